"""Near-duplicate document detection using MinHash-style signatures of word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    TokenizedTexts,
    split_batches_by_bytes,
    concat_ranges,
    hash_strings,
    splitmix64,
    matrix_rows_to_binary,
    find_run_starts,
    split_words,
)
from rallylake.llm.buckets import MAX_BANDS
from rallylake.llm.linking import (
    MAX_BLOCK_SIZE,
    cluster_by_similarity,
    with_component_min,
)
from rallylake.llm.workspace import join_texts, deduplicate_by_id, workspace
from rallylake.operators.joins import join_dimension

_TEXT_BYTES_PER_BATCH = 1 << 20
_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSimilarity:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` yields a single
    shingle of all its words. The signature is sized so that LSH banding and the signature filter each miss a pair
    exactly at the threshold with probability at most ``false_negative_rate``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        rows_per_band: int = 5,
        false_negative_rate: float = 1e-8,
    ):
        if (
            not 0 < threshold <= 1
            or not 0 < false_negative_rate < 1
            or min(shingle_words, rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold and the miss chance must lie between 0 and 1, and sizes be positive."
            )
        self.threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        band_mismatch_prob = max(1 - threshold**rows_per_band, false_negative_rate)
        self.bands = math.ceil(
            math.log(false_negative_rate) / math.log(band_mismatch_prob)
        )
        if self.bands > MAX_BANDS:
            raise ValueError(
                f"This threshold needs {self.bands} bands; choose fewer rows per band."
            )
        self.band_bytes = 2 * rows_per_band
        self.bins = self.bands * rows_per_band
        self.least_agreement = _min_matching_bins(
            self.bins, threshold, false_negative_rate
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the shingle count, shingle set digest and signature (16 bits per bin) per ``id`` and ``text``."""
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            words = split_words(pc.ascii_lower(batch["text"]))
            columns, counts = self._shingles(words, hash_strings(words.vocabulary))
            hashes = np.zeros(counts.sum(), np.uint64)
            for column in columns:
                hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(
                    0xBF58476D1CE4E5B9
                ) + column
            hashes, offsets = _sort_and_deduplicate(hashes, counts)
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.sha256(hashes[start:end]).digest()
                        for start, end in pairwise(offsets)
                    ],
                    "signature": matrix_rows_to_binary(
                        compute_minhash_signatures(hashes, sizes, self.bins).astype(
                            np.uint16
                        )
                    ),
                }
            )

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.count_nonzero(left.view(np.uint16) == right.view(np.uint16), axis=1)
            >= self.least_agreement
        )

    def confirm(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact Jaccard similarity. Shingles are dictionary-encoded, not hashed."""
        words = split_words(pc.ascii_lower(texts))
        columns, counts = self._shingles(
            words, np.arange(1, len(words.vocabulary) + 1, dtype=np.int32)
        )
        encoded = matrix_rows_to_binary(np.column_stack(columns)).dictionary_encode()
        shingles, offsets = _sort_and_deduplicate(
            encoded.indices.to_numpy().astype(np.intp), counts
        )
        shingle_sets = np.split(shingles, offsets[1:-1])

        intersection_sizes = np.zeros(len(left), np.int64)
        in_left_set = np.zeros(len(encoded.dictionary), bool)
        for start, end in pairwise([*find_run_starts(left), len(left)]):
            in_left_set[shingle_sets[left[start]]] = True
            intersection_sizes[start:end] = [
                np.count_nonzero(in_left_set[shingle_sets[i]])
                for i in right[start:end].tolist()
            ]
            in_left_set[shingle_sets[left[start]]] = False
        sizes = np.diff(offsets)
        return (
            intersection_sizes * self.threshold.denominator
            >= (sizes[left] + sizes[right] - intersection_sizes)
            * self.threshold.numerator
        )

    def _shingles(
        self, words: TokenizedTexts, word_codes: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return a word code array per shingle position (zero-padding short texts) and each text's shingle count."""
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        padded = np.insert(
            word_codes[words.ids],
            np.repeat(np.cumsum(words.counts), lengths - words.counts),
            0,
        )
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts) + concat_ranges(counts)
        return [
            padded[position:][starts] for position in range(self.shingle_words)
        ], counts


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept``.

    Documents with identical shingle sets are collapsed to one representative. Candidate pairs are then generated by
    LSH banding and verified against the full shingle sets (see :mod:`linking`).

    Null texts and texts without words have no shingles and match nothing. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text. Other columns are ignored, and empty input returns no rows.
    Texts are never truncated for hashing or comparison.
    """
    similarity = similarity or ShingleSimilarity()
    with workspace(docs.sparkSession) as ws:
        texts = docs.select(
            F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
        )
        texts = deduplicate_by_id(texts, "id", "text")
        schema = "id long, n_shingles long, digest binary, signature binary"
        signatures = ws.store(texts.mapInArrow(similarity.sketch, schema), "sketches")
        representatives = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "signature")
            .agg(F.min("id").alias("node"))
        )
        representatives = ws.store(representatives, "distinct")

        with_texts = partial(join_texts, texts.toDF("node", "text"), on="node")
        clusters = cluster_by_similarity(
            ws, representatives, with_texts, similarity, block_members
        )
        digest_components = representatives.select("digest", "node").join(
            with_component_min(clusters, "node"), "node", "left"
        )
        component_id = F.coalesce("least", "node", "id")
        results = join_dimension(signatures, digest_components, "digest").select(
            F.col("id").alias(id_column),
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )
        return ws.keep(results, "verdicts")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per cluster, as selected by :func:`find_near_duplicates`, with all input columns."""
    representatives = find_near_duplicates(
        docs, similarity, id_column, text_column
    ).filter("kept")
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    return join_texts(
        unique_docs,
        representatives,
        unique_docs[id_column] == representatives[id_column],
        "left_semi",
    )


def compute_minhash_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return ``num_bins`` values per set. Two sets match on a bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value. A bin keeps its minimum, with earlier rounds taking priority.
    A set is done once all its bins are filled, which takes one round for large sets. From round ``num_bins`` on, each
    round sends all elements to the next bin in turn, so no bin stays empty. The match count has the same concentration
    bounds as with independent bins (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    """
    signatures = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    unfilled = np.flatnonzero(sizes)
    for round_index in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = splitmix64(elements, seed=round_index)
        bin_ids = (
            ((hashes >> np.uint64(40)).view(np.int64) * num_bins) >> 24
            if round_index < num_bins
            else round_index - num_bins
        )
        values = hashes & np.uint64((1 << 40) - 1) | np.uint64(round_index << 40)
        np.minimum.at(
            signatures.ravel(),
            np.repeat(unfilled * num_bins, sizes[unfilled]) + bin_ids,
            values,
        )
        has_empty_bins = signatures[unfilled].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, sizes[unfilled])]
        unfilled = unfilled[has_empty_bins]
    return signatures


def _min_matching_bins(
    num_bins: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the minimum number of matching bins that the Chernoff bound does not rule out at this similarity."""
    for num_matches in range(num_bins if similarity < 1 else 0):
        match_rate = max(num_matches / num_bins, 1e-12)
        kl_divergence = match_rate * math.log(match_rate / similarity) + (
            1 - match_rate
        ) * math.log((1 - match_rate) / (1 - similarity))
        if (
            match_rate >= similarity
            or math.exp(-num_bins * kl_divergence) > false_negative_rate
        ):
            return num_matches
    return num_bins


def _sort_and_deduplicate(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values in place, then return the deduplicated values and each text's offset into them."""
    offsets = np.append(0, np.cumsum(counts))
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_starts = find_run_starts(
        values, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )
    return values[run_starts], np.searchsorted(run_starts, offsets)

"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    split_batches_by_bytes,
    concat_ranges,
    to_binary_array,
    sliding_uint64_view,
    splitmix64,
    get_bytes_and_offsets,
    matrix_rows_to_binary,
)
from rallylake.llm.edit_join import find_edit_similarity_edges
from rallylake.llm.edit_wavefront import edit_distances, batch_by_length
from rallylake.llm.linking import (
    MAX_BLOCK_SIZE,
    find_connected_components,
    cluster_by_similarity,
    with_component_min,
)
from rallylake.llm.workspace import join_texts, deduplicate_by_id, workspace
from rallylake.operators.joins import join_dimension

BLOCK_BYTES = 6

_TEXT_BYTES_PER_BATCH = 1 << 19
_FEATURE_BYTES = 6
_FIRST_BAND = 1024
_MIN_PAIRS_TO_VECTORISE = 32
_ASCII_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_DIGITS_TO_ZEROS = bytes.maketrans(b"123456789", b"0" * 9)

# Non-ASCII spaces and punctuation: Latin-1 marks, general punctuation, and the CJK space, comma and full stop.
_UNICODE_SEPARATORS = r"[\x{A0}¡«·»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"
# UTF-8 lead bytes of Thai and CJK characters. These scripts have no spaces, so each character starts a word.
_UNSPACED_SCRIPT_LEAD_BYTES = [0xE0, *range(0xE3, 0xEA)]


class LineSimilarity:
    """Match normalised lines whose edit similarity, 1 - distance / max length, is at least ``threshold``.

    Two lines are a candidate pair if their SimHash fingerprints match on one of the ``blocks`` (a multiple of four) and
    their normalised Hamming distance is at most ``max_distance``. By the pigeonhole principle, this includes all pairs
    that differ in fewer bits than there are blocks. It finds nearly all word substitutions, insertions and deletions,
    but can miss lines under six words or with typos in most words. With ``exhaustive``, :mod:`edit_join` then finds
    all remaining edges, at a cost quadratic in the number of lines of similar length.
    """

    band_bytes = BLOCK_BYTES

    def __init__(
        self,
        threshold: float = 0.85,
        blocks: int = 12,
        max_distance: float = 0.28,
        exhaustive: bool = False,
    ):
        if not 0 < threshold <= 1 or blocks < 4 or blocks % 4:
            raise ValueError(
                "The threshold must lie between 0 and 1, and the blocks must be a multiple of four."
            )
        self.threshold = Fraction(str(threshold))
        self.bands = blocks
        self.max_bits = int(max_distance * blocks * BLOCK_BYTES * 8)
        self.exhaustive = exhaustive

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
            <= self.max_bits
        )

    def confirm(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lines = normalise_lines(texts)
        lengths, lines = pc.utf8_length(lines).to_numpy(), lines.to_numpy(
            zero_copy_only=False
        )
        max_lengths = np.maximum(lengths[left], lengths[right])
        allowed, suffix_lengths = (
            np.array(list(map(self._limits, max_lengths.tolist())), np.int64)
            .reshape(-1, 2)
            .T
        )
        is_similar = np.abs(lengths[left] - lengths[right]) <= allowed
        for trim_lengths, mask in (
            (suffix_lengths, suffix_lengths > 0),
            (np.zeros_like(suffix_lengths), True),
        ):
            pending = np.flatnonzero(is_similar & mask)
            for batch in batch_by_length((max_lengths - trim_lengths)[pending]):
                pairs = pending[batch]
                left_lines, right_lines = (
                    _trim_suffixes(lines[side[pairs]], trim_lengths[pairs])
                    for side in (left, right)
                )
                is_similar[pairs] = within_distances(
                    left_lines, right_lines, allowed[pairs]
                )
        return is_similar

    def similar(self, one: str, other: str) -> bool:
        allowed, trim_length = self._limits(max(len(one), len(other)))
        if abs(len(one) - len(other)) > allowed:
            return False
        return (
            trim_length <= 0
            or within_distance(one[:-trim_length], other[:-trim_length], allowed)
        ) and within_distance(one, other, allowed)

    def _limits(self, max_length: int) -> tuple[int, int]:
        """Return the maximum edit distance and the suffix length to trim for the prefix check.

        Trimming equal-length suffixes never increases the distance, so comparing prefixes prunes most non-matches.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        allowed = max_length * (denominator - numerator) // denominator
        return allowed, max_length - 3 * allowed // 2 - 8


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate each connected component of similar lines, keeping the first occurrence by document id and line.

    Returns every document with all its columns, the rewritten text, and ``removed_lines``, the 0-based indices of the
    removed lines; an existing column of that name is replaced. Text is split on line feeds. Comparison ignores case
    and punctuation, and retained lines are unchanged. Lines of only whitespace and punctuation are always retained.

    Null text stays null, and the text becomes empty if every line is removed. Rows with a null id are dropped, and
    rows are deduplicated by id, keeping the greatest text. Empty input returns no rows. Texts and lines are compared
    in full regardless of length, in O(length * edit distance) time.
    """
    similarity = similarity or LineSimilarity()
    with workspace(docs.sparkSession) as work:
        docs = deduplicate_by_id(docs.drop("removed_lines"), id_column, text_column)
        texts = docs.select(
            F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
        )
        schema = f"id {texts.schema['id'].dataType.simpleString()}, line int, digest binary, signature binary"
        fingerprints = work.store(
            texts.mapInArrow(
                partial(_fingerprint_lines, blocks=similarity.bands), schema
            ),
            "lines",
        )
        lines = fingerprints.select(
            F.struct("id", "line").alias("place"), "digest", "signature"
        )
        distinct_lines = lines.groupBy("digest", "signature").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
        distinct_lines = work.store(
            distinct_lines.withColumn("node", F.monotonically_increasing_id()), "forms"
        )
        repeated = work.store(
            distinct_lines.filter("copies > 1").select("digest", "first"), "repeated"
        )
        exact_duplicates = join_dimension(lines, repeated, "digest", "inner").filter(
            "place > first"
        )
        exact_duplicates = work.store(exact_duplicates.select("place.*"), "copies")
        work.release(fingerprints)

        components = cluster_by_similarity(
            work,
            distinct_lines,
            lambda subset: _with_line_texts(subset, texts),
            similarity,
            block_members,
        )
        if similarity.exhaustive:
            merged = distinct_lines.join(components, "node", "left").withColumn(
                "node", F.coalesce("component", "node")
            )
            merged = (
                _with_line_texts(merged, texts)
                .drop("signature")
                .mapInArrow(_normalise_batches, "node long, text string")
            )
            edges = find_edit_similarity_edges(
                work, merged, similarity.threshold, similarity.similar
            )
            components = find_connected_components(
                work, edges.union(components.select("node", "component"))
            )
        clustered = work.store(
            distinct_lines.select("node", "first").join(components, "node"), "grouped"
        )
        near_duplicates = (
            with_component_min(clustered, "first")
            .filter("first > least")
            .select("first.*")
        )
        removals = (
            exact_duplicates.union(near_duplicates)
            .groupBy("id")
            .agg(F.sort_array(F.collect_list("line")).alias("removed"))
        )
        removals = work.keep(removals, "removals")

    wrapped = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    has_removals = F.col("removed").isNotNull()
    split_docs = join_texts(wrapped, removals, "id", "left").withColumn(
        "lines", F.when(has_removals, F.split(text, "\n"))
    )
    remaining = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    rewritten = F.when(has_removals, F.array_join(F.expr(remaining), "\n")).otherwise(
        text
    )
    return split_docs.select(
        *(
            (rewritten if name == text_column else F.col("row")[name]).alias(name)
            for name in docs.columns
        ),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def normalise_lines(lines: pa.Array) -> pa.Array:
    """Lowercase each line, collapse runs of punctuation and whitespace to a single space, and trim."""
    lines = pc.replace_substring_regex(pc.utf8_lower(lines), _UNICODE_SEPARATORS, " ")
    data, offsets = get_bytes_and_offsets(lines)
    data = np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8)
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed = to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim_whitespace(collapsed.view(pa.string()))


def compute_simhashes(lines: pa.Array, blocks: int) -> np.ndarray:
    """Return a row of SimHash bytes per normalised, non-empty line. Each bit is a majority vote of feature hash bits.

    The projection is sparse: each block ranks features by its own hash, and only a line's first five vote in that
    block. With a dense projection, one changed word would flip a few bits in every block. Here it changes a few blocks
    and leaves the rest intact, regardless of line length.
    """
    features, counts = _hash_word_features(lines)
    line_starts = np.cumsum(counts) - counts
    majority_bits = np.zeros((blocks, len(lines)), "<u8")
    for block, multiplier in enumerate(splitmix64(np.arange(blocks)) | np.uint64(1)):
        ranks = (features * multiplier >> np.uint64(32)).astype(np.uint32)
        selected_rank, seen_once, seen_twice = np.zeros((3, len(lines)), np.uint64)
        for _ in range(5):
            # Ranks are relative to the last selected feature, whose own rank underflows and so sorts last.
            rank_delta = np.minimum.reduceat(ranks, line_starts) + np.uint32(1)
            ranks -= np.repeat(rank_delta, counts)
            selected_rank += rank_delta
            votes = splitmix64(selected_rank, seed=block)
            majority_bits[block] |= seen_twice & votes
            seen_twice |= seen_once & votes
            seen_once |= votes
    return (
        majority_bits.T.copy()
        .view(np.uint8)
        .reshape(len(lines), blocks, 8)[:, :, :BLOCK_BYTES]
        .reshape(len(lines), -1)
    )


def within_distances(
    left_lines: list[str], right_lines: list[str], allowed: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`within_distance` for pairs of similar length, vectorising when the batch is large enough."""
    if len(left_lines) >= _MIN_PAIRS_TO_VECTORISE:
        return edit_distances(left_lines, right_lines) <= allowed
    return np.fromiter(
        map(within_distance, left_lines, right_lines, allowed.tolist()),
        bool,
        len(left_lines),
    )


def within_distance(one: str, other: str, allowed: int) -> bool:
    """Check whether the edit distance is at most ``allowed``, widening the band only while inconclusive."""
    band = _FIRST_BAND
    while edit_distance(one, other, band) > allowed:
        if band >= allowed:
            return False
        band = min(4 * band, allowed)
    return True


def edit_distance(one: str, other: str, band: int | None = None) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm, one DP column at a time (Myers, 1999).

    With ``band``, only rows within that distance of the diagonal are kept, so a result above it may be an overestimate.
    """
    for _ in ("front", "back"):
        prefix_length = len(commonprefix([one, other]))
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    band = band or max(len(one), len(other), 1)
    top = bottom = dropped_delta = vertical_pos = vertical_neg = 0
    for start in range(0, len(other), band):
        dropped_rows = min(max(start - band, 0), len(one)) - top
        dropped_delta += (vertical_pos % (1 << dropped_rows)).bit_count() - (
            vertical_neg % (1 << dropped_rows)
        ).bit_count()
        top += dropped_rows
        overlap = bottom - top
        bottom = min(start + 2 * band, len(one))
        column_mask = (1 << bottom - top) - 1
        vertical_pos = vertical_pos >> dropped_rows | column_mask >> overlap << overlap
        vertical_neg = vertical_neg >> dropped_rows

        char_masks: dict[str, int] = {}
        for position, char in enumerate(one[top:bottom]):
            char_masks[char] = char_masks.get(char, 0) | 1 << position
        for char in other[start : start + band]:
            match_mask = char_masks.get(char, 0)
            diagonal_zero = (
                ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
                | match_mask
                | vertical_neg
            )
            horizontal_pos = (
                vertical_neg | (diagonal_zero | vertical_pos) ^ column_mask
            ) << 1 | 1
            horizontal_neg = (vertical_pos & diagonal_zero) << 1
            vertical_pos = (
                horizontal_neg | (diagonal_zero | horizontal_pos) ^ column_mask
            ) & column_mask
            vertical_neg = horizontal_pos & diagonal_zero & column_mask
    return (
        len(other)
        + dropped_delta
        + vertical_pos.bit_count()
        - vertical_neg.bit_count()
        + len(one)
        - bottom
    )


def _trim_suffixes(lines: np.ndarray, trim_lengths: np.ndarray) -> list[str]:
    return [
        line[: -trim_length or None]
        for line, trim_length in zip(lines, trim_lengths.tolist())
    ]


def _hash_word_features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the byte shingle at the start of each word, and the word count of each line.

    A short word's shingle extends into the next word; otherwise stop words would make all lines in a language look
    similar. Digits are mapped to zero so that dates and counters do not affect the hash.
    """
    data, offsets = get_bytes_and_offsets(lines)
    starts = np.zeros(len(data), bool)
    starts[1:] = data[:-1] == 0x20
    lead_positions = np.flatnonzero(data >= 0xE0)
    starts[offsets[:-1]] = starts[
        lead_positions[np.isin(data[lead_positions], _UNSPACED_SCRIPT_LEAD_BYTES)]
    ] = True
    starts = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(starts, offsets))

    digits_masked = np.frombuffer(
        data.tobytes().translate(_DIGITS_TO_ZEROS) + bytes(8), np.uint8
    )
    unused_bytes = 8 - np.minimum(
        np.repeat(offsets[1:], counts) - starts, _FEATURE_BYTES
    )
    return (
        splitmix64(
            sliding_uint64_view(digits_masked)[starts]
            << (8 * unused_bytes).astype(np.uint64)
        ),
        counts,
    )


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        counts = pc.list_value_length(doc_lines).to_numpy()
        lines = pa.record_batch(
            {
                "id": batch["id"].take(np.repeat(np.arange(len(batch)), counts)),
                "line": concat_ranges(counts).astype(np.int32),
                "text": normalise_lines(doc_lines.flatten()),
            }
        )
        for chunk in split_batches_by_bytes(
            [lines.filter(pc.not_equal(lines["text"], ""))],
            "text",
            2 * _TEXT_BYTES_PER_BATCH,
        ):
            encoded = chunk["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "line": chunk["line"],
                    "digest": pa.array(
                        [hashlib.sha256(line).digest()[:16] for line in encoded],
                        pa.binary(),
                    ),
                    "signature": matrix_rows_to_binary(
                        compute_simhashes(chunk["text"], blocks)
                    ),
                }
            )


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        yield pa.record_batch(
            {"node": batch["node"], "text": normalise_lines(batch["text"])}
        )


def _with_line_texts(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    requested_lines = F.collect_list(F.struct("node", "signature", "first.line")).alias(
        "wanted"
    )
    joined = join_texts(
        texts,
        distinct_lines.groupBy(F.col("first.id").alias("id")).agg(requested_lines),
        "id",
    )
    # The outer transform only binds the split text to a name, so it is split once rather than once per requested line.
    lookup_expr = "lines -> transform(wanted, form -> (form.node, form.signature, lines[form.line]))"
    return joined.selectExpr(
        f"inline(transform(array(split(text, '\\n')), {lookup_expr})[0]) AS (node, signature, text)"
    )

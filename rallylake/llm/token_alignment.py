"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token boundaries shared by A and B split a text into *groups*: the shortest token spans that decode to the same bytes
on both sides, as needed for distillation between models with different vocabularies. Two tokens with overlapping
byte ranges form a *link*, and link counts over a corpus give a mapping from A's token ids to B's.

Tokens are never exploded into Spark rows. Tasks hold them as flat Arrow arrays and shuffle only counts per id pair.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    split_batches_by_bytes,
    slice_by_bytes,
    to_binary_array,
    get_bytes_and_offsets,
    unpack_column,
)
from rallylake.llm.plain_tokens import (
    PlainTokenizer,
    broadcast_with_code,
    concat_token_bytes,
)
from rallylake.llm.word_memo import encode_by_words, create_worker_memo
from rallylake.llm.workspace import join_texts, workspace
from rallylake.operators.joins import join_dimension

MAX_BROADCAST_PAIRS = 2_000_000

_TEXT_BYTES_PER_ENCODING = 2 << 20
_TEXT_BYTES_PER_ALIGNMENT = 1 << 17
_LINK_BYTES_PER_BATCH = 4 << 20
_PAIRS_PER_TASK = 2_000_000
_GROUPS_TYPE = "array<struct<a: array<int>, b: array<int>>>"
_LINK_COLUMNS = ("link_pairs", "link_times")

# Delimiters after an id in the text format: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class TokenAligner:
    """Aligns the tokens of each text, with a prefix space added, and counts and scores their links.

    Each row is an independent document, so null or duplicate ids need no special handling, and empty input yields
    no rows. A text has no tokens if it is null or empty, or if it does not round-trip byte for byte through both
    tokenizers. Texts are never truncated, so memory use is proportional to the longest one.
    """

    def __init__(self, spark: SparkSession, a: PlainTokenizer, b: PlainTokenizer):
        both = _CombinedTokenizer(a, b)
        self._b_size = len(b.spellings)
        self._pair_type = both.pair_type
        self._both = broadcast_with_code(spark, both)
        self._memo = create_worker_memo(spark)

    def align(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        groups_as_text: bool = False,
    ) -> DataFrame:
        """Return each document's id, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

        A group is a struct of id arrays ``a`` and ``b``; the text format is ``a1,a2|b1;a3|b2,b3``. ``link_pairs`` and
        ``link_times`` hold the packed links used by :meth:`count_links` and :meth:`score_links`. Other columns of
        ``docs`` are ignored. Does not shuffle.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        schema = (
            f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
            f"groups {'string' if groups_as_text else _GROUPS_TYPE}, link_pairs binary, link_times binary"
        )
        align_fn = partial(
            _align_batches,
            both=self._both,
            memo=self._memo,
            groups_as_text=groups_as_text,
        )
        return texts.mapInArrow(align_fn, schema).withColumnRenamed("id", id_column)

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """Count the ``documents`` that link each (``a_id``, ``b_id``) pair.

        ``best`` flags the pairs with the highest count for their ``a_id``, including ties. Each window partition holds
        at most one row per token id of B.
        """
        partial_counts = aligned.select("link_pairs").mapInArrow(
            partial(_count_pairs, pair_type=self._pair_type),
            "pair long, documents long",
        )
        counts = partial_counts.groupBy(
            F.expr(f"int(pair DIV {self._b_size}) AS a_id"),
            F.expr(f"int(pair % {self._b_size}) AS b_id"),
        ).agg(F.sum("documents").alias("documents"))
        return counts.withColumn(
            "best",
            F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
        )

    def score_links(
        self, aligned: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Replace each document's links with ``n_best`` (number of ``best`` links) and ``count_sum`` (summed pair counts).

        Counts for up to ``broadcast_pairs`` of the most frequent pairs are broadcast. The remaining links are joined
        to their counts, so hot keys never enter that shuffle. Other columns are passed through, and any existing
        ``n_best`` or ``count_sum`` column is overwritten.
        """
        spark = aligned.sparkSession
        passthrough = F.struct(
            *(
                aligned[name]
                for name in aligned.drop(*_LINK_COLUMNS, "n_best", "count_sum").columns
            )
        )
        with workspace(spark) as work:
            row_id = F.monotonically_increasing_id().alias("row")
            links = work.store(
                aligned.select(row_id, passthrough.alias("carried"), *_LINK_COLUMNS),
                "links",
            )
            pair_expr = f"bigint(a_id) * {self._b_size} + b_id AS pair"
            counts = work.store(
                self.count_links(links).selectExpr(pair_expr, "documents", "best"),
                "counts",
            )

            threshold = _common_count_threshold(counts, broadcast_pairs)
            common = (
                counts.filter(F.col("documents") >= threshold).toArrow().sort_by("pair")
            )
            score_fn = partial(
                _score_common_pairs,
                common=spark.sparkContext.broadcast(common),
                pair_type=self._pair_type,
            )
            schema_df = links.drop(*_LINK_COLUMNS).selectExpr(
                "*",
                "0L AS n_best",
                "0L AS count_sum",
                "CAST(NULL AS array<struct<pair: long, times: long>>) AS rare",
            )
            scored = work.keep(links.mapInArrow(score_fn, schema_df.schema), "scored")

            rare = join_dimension(
                scored.selectExpr("row", "inline(rare)"),
                counts.filter(f"documents < {threshold}"),
                "pair",
            )
            rare = rare.groupBy("row").agg(
                F.expr("sum(if(best, times, 0)) AS more_best"),
                F.expr("sum(times * documents) AS more_counts"),
            )
            return join_texts(
                scored.drop("rare"), work.keep(rare, "rare"), "row", "left"
            ).selectExpr(
                "carried.*",
                "n_best + zeroifnull(more_best) AS n_best",
                "count_sum + zeroifnull(more_counts) AS count_sum",
            )


class _CombinedTokenizer:
    """Wraps both tokenizers, offsetting B's ids by A's vocabulary size so each word needs only one lookup."""

    def __init__(self, a: PlainTokenizer, b: PlainTokenizer):
        self.a, self.b = a, b
        vocab_sizes = len(a.spellings), len(b.spellings)
        self.pair_type = np.dtype(
            "<u4" if vocab_sizes[0] * vocab_sizes[1] <= 2**32 else "<i8"
        )
        self.labels = pa.array(
            [
                f"{token_id}{sep}".encode()
                for token_id in range(max(vocab_sizes))
                for sep in _SEPARATORS
            ]
        )

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        b_offset = len(self.a.spellings)
        for a_ids, b_ids in zip(self.a.encode_words(texts), self.b.encode_words(texts)):
            yield array(
                "i", a_ids + [token_id + b_offset for token_id in b_ids]
            ).tobytes()

    def separate(self, encoded: pa.Array) -> list[pa.ListArray]:
        """Split each text's combined encoding into A's token ids and B's token ids."""
        data, offsets = get_bytes_and_offsets(encoded)
        ids = data.view(np.int32)
        b_offset = len(self.a.spellings)
        sides = (np.flatnonzero(ids < b_offset), 0), (
            np.flatnonzero(ids >= b_offset),
            b_offset,
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(idx, offsets // 4), ids[idx] - id_offset
            )
            for idx, id_offset in sides
        ]


class _TokenizedBatch(NamedTuple):
    """One tokenizer's flattened tokens for a batch. Byte offsets are relative to the start of the batch."""

    ids: pa.Array
    documents: pa.Array
    byte_ends: pa.Array
    token_of_byte: pa.Array

    @classmethod
    def of(cls, id_lists: pa.ListArray, vocab: pa.Array) -> _TokenizedBatch:
        ids = pc.list_flatten(id_lists)
        byte_ends = pc.cumulative_sum(pc.binary_length(vocab).take(ids))
        offsets = _ends_to_offsets(byte_ends)
        token_spans = pa.ListArray.from_arrays(offsets, pa.nulls(offsets[-1].as_py()))
        return cls(
            ids,
            pc.list_parent_indices(id_lists),
            byte_ends,
            pc.list_parent_indices(token_spans),
        )

    def keyed_by_end(self, document_starts: pa.Array, index_column: str) -> pa.Table:
        """Return token indices keyed by ``document`` and the token's ``end`` byte offset within that document."""
        ends = pc.subtract(self.byte_ends, document_starts.take(self.documents))
        indices = np.arange(len(ends), dtype=np.int32)
        return pa.table(
            {
                "document": self.documents.cast(pa.int32()),
                "end": ends,
                index_column: indices,
            }
        )

    def ids_ending(self, byte_ends: pa.Array) -> pa.Array:
        """Return the id of the token containing the last byte before each offset."""
        return self.ids.take(self.token_of_byte.take(pc.subtract(byte_ends, 1)))


def _align_batches(
    batches: Iterator[pa.RecordBatch],
    both: Broadcast,
    memo: Broadcast,
    groups_as_text: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_ENCODING):
        texts = batch["text"].cast(pa.binary()).fill_null(b"")
        texts = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        encoded = encode_by_words(
            texts, both.value.encode_words, memo.value, only_at_spaces=True
        )
        for rows in slice_by_bytes(texts, _TEXT_BYTES_PER_ALIGNMENT):
            columns = _align_tokens(
                texts[rows], encoded[rows], both.value, groups_as_text
            )
            yield pa.record_batch({"id": batch["id"][rows], **columns})


def _align_tokens(
    texts: pa.Array, encoded: pa.Array, both: _CombinedTokenizer, groups_as_text: bool
) -> dict[str, pa.Array]:
    id_lists, vocabs = both.separate(encoded), (both.a.spellings, both.b.spellings)
    decoded_sides = (
        concat_token_bytes(vocab.take(side.values), side.offsets)
        for side, vocab in zip(id_lists, vocabs)
    )
    round_trips = pc.and_(*(pc.equal(decoded, texts) for decoded in decoded_sides))
    if round_trips.false_count:
        texts, id_lists = pc.if_else(round_trips, texts, b""), both.separate(
            pc.if_else(round_trips, encoded, b"")
        )
    a, b = map(_TokenizedBatch.of, id_lists, vocabs)

    starts = _ends_to_offsets(pc.cumulative_sum(pc.binary_length(texts)))
    shared_boundaries = a.keyed_by_end(starts, "a").join(
        b.keyed_by_end(starts, "b"),
        ["document", "end"],
        join_type="inner",
        use_threads=False,
    )
    # A hash join does not preserve order, but group end indices ascend on both sides, so each can be sorted separately.
    a_last, b_last = (np.sort(shared_boundaries[side].to_numpy()) for side in "ab")

    n_a, n_b = (np.diff(side.offsets).astype(np.int64) for side in id_lists)
    group_offsets = np.searchsorted(a_last, id_lists[0].offsets)
    n_groups = np.diff(group_offsets)
    if groups_as_text:
        groups = _format_groups(*id_lists, a_last, b_last, both.labels)
    else:
        spans = (
            pa.ListArray.from_arrays(np.append(0, last + 1), side.ids)
            for side, last in ((a, a_last), (b, b_last))
        )
        groups = pa.ListArray.from_arrays(
            group_offsets, pa.StructArray.from_arrays(list(spans), ["a", "b"])
        )
    counts = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_a + n_b - n_groups,
    }
    return {**counts, "groups": groups, **_pack_links(a, b, b_last, len(texts), both)}


def _pack_links(
    a: _TokenizedBatch,
    b: _TokenizedBatch,
    b_last: np.ndarray,
    num_docs: int,
    both: _CombinedTokenizer,
) -> dict[str, pa.Array]:
    """Pack each document's distinct id pairs and their link counts into binary columns.

    An overlap ends where one of its two tokens ends. So every token of A links to the token of B containing its last
    byte, and vice versa for the tokens of B that do not end a group.
    """
    is_interior = np.ones(len(b.ids), bool)
    is_interior[b_last] = False
    a_ids = pa.concat_arrays([a.ids, a.ids_ending(b.byte_ends.filter(is_interior))])
    b_ids = pa.concat_arrays([b.ids_ending(a.byte_ends), b.ids.filter(is_interior)])
    links = pa.table(
        {
            "document": pa.concat_arrays(
                [a.documents, b.documents.filter(is_interior)]
            ).cast(pa.int32()),
            "pair": pc.add(pc.multiply(a_ids, len(both.b.spellings)), b_ids).cast(
                pa.from_numpy_dtype(both.pair_type)
            ),
        }
    )
    pair_counts = links.group_by(["document", "pair"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    doc_indices, pairs, link_counts = (
        column.to_numpy() for column in pair_counts.sort_by("document").columns
    )
    offsets = np.searchsorted(doc_indices, np.arange(num_docs + 1))
    return {
        "link_pairs": to_binary_array(pairs, offsets),
        "link_times": to_binary_array(link_counts.astype("<u4"), offsets),
    }


def _format_groups(
    a: pa.ListArray,
    b: pa.ListArray,
    a_last: np.ndarray,
    b_last: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    """Format groups as text by interleaving their ids and looking up each id and separator in ``labels``."""
    a_labels, b_labels = (side.values.to_numpy() * len(_SEPARATORS) for side in (a, b))
    a_labels[a_last] += _SEPARATORS.index("|")
    b_labels[b_last] += _SEPARATORS.index(";")
    b_labels[np.unique(b.offsets)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )

    run_lengths = np.diff([a_last, b_last], prepend=-1).T.ravel()
    from_a = np.repeat(np.tile([True, False], len(a_last)), run_lengths)
    merged = np.empty(len(from_a), np.int32)
    merged[np.flatnonzero(from_a)], merged[np.flatnonzero(~from_a)] = a_labels, b_labels
    return concat_token_bytes(labels.take(merged), pc.add(a.offsets, b.offsets)).view(
        pa.string()
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], pair_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts. Pairs are unique within a document, so these are document frequencies."""
    counts = empty_counts = pa.table(
        {"pair": pa.array([], pa.int64()), "documents": pa.array([], pa.int64())}
    )
    for batch in split_batches_by_bytes(batches, "link_pairs", _LINK_BYTES_PER_BATCH):
        pairs = unpack_column(batch["link_pairs"], pair_type).astype(np.int64)
        combined = pa.concat_tables(
            [counts, pa.table({"pair": pairs, "documents": np.ones_like(pairs)})]
        )
        counts = combined.group_by("pair", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        counts = counts.rename_columns({"documents_sum": "documents"})
        if len(counts) > _PAIRS_PER_TASK:
            yield from counts.to_batches()
            counts = empty_counts
    yield from counts.to_batches()


def _common_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    total_pairs = 0
    for bits, num_pairs in sorted(
        counts.groupBy(F.expr("length(bin(documents))")).count().collect(), reverse=True
    ):
        total_pairs += num_pairs
        if total_pairs > max_pairs:
            return 1 << bits
    return 1


def _score_common_pairs(
    batches: Iterator[pa.RecordBatch], common: Broadcast, pair_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of links found in the ``common`` broadcast table, and return unmatched links in ``rare``."""
    # Append a sentinel entry for pairs missing from the table.
    common_pairs, doc_counts, is_best = (
        np.append(common.value[name], 0) for name in ("pair", "documents", "best")
    )
    for batch in split_batches_by_bytes(batches, "link_pairs", _LINK_BYTES_PER_BATCH):
        data, offsets = get_bytes_and_offsets(batch["link_pairs"])
        pairs, offsets = data.view(pair_type), offsets // pair_type.itemsize
        link_counts = unpack_column(batch["link_times"], "<u4").astype(np.int64)

        encoded = pa.array(pairs).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = np.searchsorted(common_pairs[:-1], distinct)
        indices = np.where(
            common_pairs[indices] == distinct, indices, len(common_pairs) - 1
        )[encoded.indices.to_numpy()]
        prefix_sums = (
            np.append(0, np.cumsum(link_counts * values[indices]))[offsets]
            for values in (is_best, doc_counts)
        )

        missing = np.flatnonzero(indices == len(common_pairs) - 1)
        rare = pa.StructArray.from_arrays(
            [pairs[missing].astype(np.int64), link_counts[missing]], ["pair", "times"]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "carried": batch["carried"],
                **dict(zip(("n_best", "count_sum"), map(np.diff, prefix_sums))),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(missing, offsets), rare
                ),
            }
        )


def _ends_to_offsets(ends: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], ends.type), ends])

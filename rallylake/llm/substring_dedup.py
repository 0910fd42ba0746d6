"""Exact substring deduplication: remove byte ranges that already occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.anchors import find_shared_spans
from rallylake.llm.batches import split_batches_by_bytes
from rallylake.llm.prefix_doubling import SEED_WIDTH, find_duplicate_spans
from rallylake.llm.workspace import join_texts, deduplicate_by_id, workspace
from rallylake.operators.joins import join_dimension

_MAX_LENGTH = 4096
_TEXT_BYTES_PER_BATCH = 4 << 20
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document with its integer id, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``) and the remaining ``kept_bytes``. The output is binary because a span boundary may fall inside a
    multi-byte character. Substrings are matched against the original input and never cross document boundaries;
    repeats within a single document are kept.

    Only the first of a set of identical documents is searched, and only in candidate segments that could contain
    duplicates (:mod:`anchors`). Prefix doubling then identifies the duplicate windows (:mod:`prefix_doubling`).

    Null text is treated as empty, and text shorter than ``length`` is never changed. Rows with a null id are dropped,
    and rows sharing an id are deduplicated by keeping the greatest text. Other columns are ignored, and empty input
    gives empty output. Texts are never truncated.
    """
    if not SEED_WIDTH <= length <= _MAX_LENGTH:
        raise ValueError(
            f"The length of a repeat must be {SEED_WIDTH} to {_MAX_LENGTH} bytes."
        )
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), content.alias("content")
    )

    with workspace(docs.sparkSession) as work:
        texts = deduplicate_by_id(texts, "id", "content")
        digests = texts.selectExpr(
            "id",
            "bigint(length(content)) AS size",
            "unhex(sha2(content, 256)) AS digest",
        )
        digests = work.store(digests.filter(F.col("size") >= length), "digests")
        originals = digests.groupBy("digest").agg(F.min("id").alias("original"))
        exact_duplicates = join_dimension(digests, originals, "digest").filter(
            "id > original"
        )
        exact_duplicates = work.store(
            exact_duplicates.selectExpr("id", "0L AS start", "size AS end"), "copies"
        )

        total_bytes = digests.agg(F.sum("size")).first()[0] or 0
        deduplicated_texts = join_texts(texts, exact_duplicates, "id", "left_anti")
        candidate_ranges = work.store(
            find_shared_spans(deduplicated_texts, length, total_bytes), "ranges"
        )
        ranges_agg = F.collect_list(F.struct("confined", "key", "start", "size")).alias(
            "ranges"
        )
        segments_expr = "transform(ranges, r -> struct(r.confined, r.key, r.start, substring(content, r.start + 1, r.size)))"
        segments = join_texts(
            texts, candidate_ranges.groupBy("id").agg(ranges_agg), "id"
        ).selectExpr(
            "id", f"inline({segments_expr}) AS (confined, key, start, content)"
        )
        spans = find_duplicate_spans(
            work, work.store(segments, "stretches"), length
        ).unionByName(exact_duplicates)
        bounds = F.flatten(F.sort_array(F.collect_list(F.array("start", "end"))))
        removals = work.keep(
            spans.groupBy("id").agg(bounds.alias("bounds")), "removals"
        )

    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary"
    return (
        join_texts(texts, removals, "id", "left")
        .mapInArrow(_remove_spans_from_batches, schema)
        .withColumnRenamed("id", id_column)
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "content", _TEXT_BYTES_PER_BATCH):
        contents = batch["content"].to_pylist()
        spans, kept_bytes = zip(
            *map(_remove_spans, contents, batch["bounds"].to_pylist())
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
        )


def _remove_spans(
    content: bytes, bounds: list[int] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans, and return them with the bytes that remain after removing them.

    ``bounds`` is a flat ``[start, end, start, end, ...]`` list sorted by start.
    """
    spans, kept_chunks, cursor = [], [], 0
    for start, end in zip(bounds[::2], bounds[1::2]) if bounds else ():
        if spans and start <= cursor:
            start = spans.pop()[0]
        else:
            kept_chunks.append(content[cursor:start])
        cursor = max(cursor, end)
        spans.append((start, cursor))
    return spans, b"".join([*kept_chunks, content[cursor:]])

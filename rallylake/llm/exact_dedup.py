"""Exact deduplication by sorting on the text itself and comparing adjacent rows in full."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylake.llm.splitters import Splitters, as_json
from rallylake.llm.workspace import get_shuffle_partitions, workspace

_PREFIX_BYTES = 16
_SAMPLES_PER_SLICE = 40


def fold_case_and_spaces(text: Column) -> Column:
    """Lowercase the text and collapse whitespace. Usable as a normaliser for :func:`find_exact_duplicates`."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Rows are range-partitioned on sampled boundaries and sorted within each partition. A new group starts wherever the
    normalised bytes differ from the previous row's. Texts are shuffled once, and equality never relies on a hash. A
    large duplicate group can span several partitions, and is merged by comparing its first row from each.

    Null text is treated as empty, and null ids rank last. Repeated rows are all counted and returned, and exactly one
    row per group is marked as kept. Other columns are ignored, and empty input returns no rows.
    Texts are compared in full regardless of length.
    """
    sort_order, keep_agg = {
        "smallest": (F.asc_nulls_last, F.min),
        "largest": (F.desc_nulls_last, F.max),
    }[keep]
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    keyed = docs.select(
        F.col(id_column).alias("id"), content.alias("content")
    ).withColumns(
        {
            "prefix": F.substring("content", 1, _PREFIX_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    splitters = _sample_splitters(keyed, num_partitions)

    group_keys = ["slice", "prefix", "hash"]
    content_window = Window.partitionBy(*group_keys).orderBy(
        "content", sort_order("id")
    )
    run_window = Window.partitionBy(*group_keys, "run")
    at_boundary = F.col("hash").isin(
        *(splitters.at(F.col("slice") - offset)["hash"] for offset in (0, 1))
    )
    runs = (
        keyed.withColumn("slice", splitters.count_up_to(_range_partition_key()))
        .repartitionById(num_partitions, "slice")
        .withColumn(
            "opens", ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
        )
        .select(
            *group_keys,
            "id",
            "opens",
            F.count_if("opens")
            .over(content_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("run"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("opens") & at_boundary, F.col("content")).alias(
                "border_content"
            ),
        )
        .withColumns(
            {
                "run_keep_id": keep_agg("id").over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )
    with workspace(docs.sparkSession) as work:
        runs = work.keep(runs, "runs")

    # Only a partition's first and last runs can cross a boundary, so this is two small rows per partition.
    boundary_window = Window.partitionBy("border_content")
    merged_runs = runs.filter("border_content IS NOT NULL").select(
        *group_keys,
        "run",
        keep_agg("run_keep_id").over(boundary_window).alias("keep_id"),
        F.sum("run_size").over(boundary_window).alias("size"),
    )
    keep_id = F.coalesce("keep_id", "run_keep_id")
    return runs.join(F.broadcast(merged_runs), [*group_keys, "run"], "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("opens") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def _range_partition_key() -> Column:
    """Build a compact key that keeps equal texts adjacent. The hash splits shared prefixes; the id splits duplicates."""
    return F.struct("prefix", "hash", F.xxhash64("id").alias("copy"))


def _sample_splitters(keyed: DataFrame, num_partitions: int) -> Splitters:
    fraction = min(1.0, num_partitions * _SAMPLES_PER_SLICE / max(keyed.count(), 1))
    keys = keyed.sample(fraction, seed=0).select(_range_partition_key().alias("key"))
    sample = keys.agg(
        F.transform(F.sort_array(F.collect_list("key")), as_json)
    ).first()[0]
    boundaries = (
        [
            sample[len(sample) * index // num_partitions]
            for index in range(1, num_partitions)
        ]
        if sample
        else []
    )
    return Splitters(boundaries, keys.schema["key"].dataType)

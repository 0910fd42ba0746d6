"""Shard rows along a Hilbert curve over metadata columns, so that a filter on any of them can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import map_concurrently
from rallylake.llm.splitters import Splitters, as_json
from rallylake.operators.ordering import (
    GroupSum,
    RowNumber,
    SumBefore,
    add_global_row_number,
    with_window_measures,
)


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (a consecutive, zero-based row number within the shard).

    Each dimension, of any sortable type, is quantised into ``2 ** bits`` buckets by its exact quantiles. Rows are
    sorted by the Hilbert index of their cell, then by the tie-breaker columns ``ties``, and split into contiguous
    ranges. Shard sizes differ by at most one row or, with a ``weight`` column, deviate from the mean shard weight by at
    most the largest row weight. A hot cell can span multiple shards.

    All rows are kept, including duplicates. A null dimension goes in the lowest bucket, and a null or negative weight
    counts as 0. Rows with the same cell and ``ties`` get adjacent slots in arbitrary order. Existing output columns are
    overwritten, and empty input gives empty output.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Sharding needs a shard, a dimension, 1 to 16 bits for each and at most 63 bits in all."
        )
    dimension_splitters = map_concurrently(
        df.sparkSession,
        lambda name: _compute_quantile_splitters(df, name, bits),
        dimensions,
    )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    cells = df.select(
        F.struct("*").alias("row"),
        F.struct(*ties).alias("ties"),
        F.greatest(F.col(weight) if weight else F.lit(1), F.lit(0)).alias("weight"),
        *(
            splitters.count_up_to(F.col(name)).alias(axis)
            for splitters, name, axis in zip(dimension_splitters, dimensions, axes)
        ),
    )
    indexed = with_hilbert_index(cells, axes, bits)
    sharded = (
        _shard_by_weight(indexed, num_shards)
        if weight
        else _shard_by_row_count(indexed, num_shards)
    )
    added_columns = ("curve_index", "shard", "slot")
    return sharded.select(
        *(F.col("row")[name].alias(name) for name in df.drop(*added_columns).columns),
        *added_columns,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path.

    Each file covers a contiguous range of the Hilbert curve, so Parquet statistics enable data skipping.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    From the most significant bit down, each coordinate contributes one Gray-coded digit, then inverts or swaps the
    lower bits to orient the next subcube (Skilling, "Programming the Hilbert curve", 2004).
    """
    first_axis = axes[0]
    cells = cells.withColumn("curve_index", F.lit(0).cast("long"))
    for bit in reversed(range(bits)):
        lower_mask = (1 << bit) - 1
        for axis in axes:
            digit = f"(shiftright({axis}, {bit}) & 1)"
            swap_mask = f"(({first_axis} ^ {axis}) & {lower_mask})"
            updates = {
                "curve_index": f"curve_index * 2 + ({digit} ^ (curve_index & 1))",
                axis: f"{axis} ^ IF({digit} = 1, 0, {swap_mask})",
                first_axis: f"{first_axis} ^ IF({digit} = 1, {lower_mask}, {swap_mask})",
            }
            cells = cells.withColumns(
                {name: F.expr(expression) for name, expression in updates.items()}
            )
    return cells.drop(*axes)


def _compute_quantile_splitters(df: DataFrame, dimension: str, bits: int) -> Splitters:
    """Return the minimum value at or above each quantile bucket.

    A value's bucket is determined by the midpoint of its cumulative frequency range.
    """
    counts = df.groupBy(F.col(dimension).alias("value")).count().dropna()
    cumulative_counts = with_window_measures(
        counts, [], ["value"], before=SumBefore("count"), total=GroupSum("count")
    )
    bucket = F.expr(f"(2 * before + count) * {1 << bits} DIV (2 * total)").alias(
        "level"
    )
    boundaries: list[str] = []
    for bucket_index, min_value in sorted(
        cumulative_counts.groupBy(bucket).agg(as_json(F.min("value"))).collect()
    ):
        boundaries += [min_value] * (bucket_index - len(boundaries))
    return Splitters(boundaries, counts.schema["value"].dataType)


def _shard_by_row_count(df: DataFrame, num_shards: int) -> DataFrame:
    numbered, row_count = add_global_row_number(df, ["curve_index", "ties"], "number")
    sharded = numbered.withColumn(
        "shard", F.expr(f"int((number - 1) * {num_shards} DIV {max(row_count, 1)}L)")
    )
    return sharded.withColumn(
        "slot",
        F.expr(
            f"number - 1 - (shard * {row_count}L + {num_shards - 1}) DIV {num_shards}"
        ),
    )


def _shard_by_weight(df: DataFrame, num_shards: int) -> DataFrame:
    cumulative_weights = with_window_measures(
        df,
        [],
        ["curve_index", "ties"],
        number=RowNumber(),
        before=SumBefore("weight"),
        total=GroupSum("weight"),
    )
    midpoint_fraction = "zeroifnull(try_divide(before + weight / 2, total))"
    sharded = cumulative_weights.withColumn(
        "shard",
        F.expr(f"least(int({midpoint_fraction} * {num_shards}), {num_shards - 1})"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first_number"))
    return sharded.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.expr("number - first_number")
    )

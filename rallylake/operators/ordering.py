"""Exact ranks, running totals and lag/lead values for groups that are too large for one task.

A standard window sends each group to a single task, and a group here can be a whole country. Instead, the rows are
range-partitioned on the full sort key into evenly sized partitions (*slices*), windows run within each slice, and the
few groups that cross a slice boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rallylake.functions.scoring import ColumnOrName
from rallylake.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"


class WindowMeasure(ABC):
    """A window function split into a slice-local result and a carry-over from the group's other slices."""

    @abstractmethod
    def local(self, row_window: WindowSpec, rank_window: WindowSpec) -> Column:
        """Compute the measure within one slice. ``rank_window`` is ordered by the first sort key only."""

    @abstractmethod
    def summary(self, local: Column) -> Column:
        """Aggregate one slice of a group."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the slice summaries of its group."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Compute the final value. ``carry`` is null for a group that lies within one slice."""


class RowNumber(WindowMeasure):
    def local(self, row_window, rank_window):
        return F.col(_POSITION)

    def summary(self, local):
        return F.max(local)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return local + F.zeroifnull(carry)


@dataclass(frozen=True)
class SumBefore(WindowMeasure):
    """Sum over the preceding rows; 0 for the first row."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.sum(self.value).over(_preceding_rows_frame(row_window))

    def summary(self, local):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return F.zeroifnull(local) + F.zeroifnull(carry)


@dataclass(frozen=True)
class GroupSum(WindowMeasure):
    """Sum over the whole group."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.sum(self.value).over(_full_partition_frame(row_window))

    def summary(self, local):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_full_partition_frame(slice_window))

    def combine(self, local, carry):
        return F.coalesce(carry, local)


@dataclass(frozen=True)
class MaxBefore(WindowMeasure):
    """Maximum over the preceding rows; null for the first row."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.max(self.value).over(_preceding_rows_frame(row_window))

    def summary(self, local):
        return F.max(self.value)

    def carry(self, summary, slice_window):
        return F.max(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return F.greatest(local, carry)


@dataclass(frozen=True)
class First(WindowMeasure):
    """Value from the group's first row. ``value`` must be non-null."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.first(self.value).over(row_window)

    def summary(self, local):
        return F.min_by(self.value, _POSITION)

    def carry(self, summary, slice_window):
        return F.first(summary).over(slice_window)

    def combine(self, local, carry):
        return F.coalesce(carry, local)


@dataclass(frozen=True)
class Previous(WindowMeasure):
    """Value from the previous row (``lag``); null for the first row. ``value`` must be non-null."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.lag(self.value).over(row_window)

    def summary(self, local):
        return F.max_by(self.value, _POSITION)

    def carry(self, summary, slice_window):
        return F.lag(summary).over(slice_window)

    def combine(self, local, carry):
        return F.coalesce(local, carry)


@dataclass(frozen=True)
class Next(WindowMeasure):
    """Value from the next row (``lead``); null for the last row. ``value`` must be non-null."""

    value: ColumnOrName

    def local(self, row_window, rank_window):
        return F.lead(self.value).over(row_window)

    def summary(self, local):
        return F.min_by(self.value, _POSITION)

    def carry(self, summary, slice_window):
        return F.lead(summary).over(slice_window)

    def combine(self, local, carry):
        return F.coalesce(local, carry)


@dataclass(frozen=True)
class _RankWithTies(WindowMeasure):
    """A rank shared by rows with equal ``value``, which must be the first sort key. Ties may span slices."""

    value: ColumnOrName

    def summary(self, local):
        return F.struct(
            F.min_by(self.value, _POSITION).alias("first"),
            F.max_by(self.value, _POSITION).alias("last"),
            F.max(local).alias("last_rank"),
            F.max(_POSITION).alias("rows"),
        )

    @staticmethod
    def continues_tie(summary: Column, slice_window: WindowSpec) -> Column:
        previous = F.lag(summary).over(slice_window)
        return previous.isNotNull() & previous["last"].eqNullSafe(summary["first"])


class DenseRank(_RankWithTies):
    """Rank without gaps: one plus the number of distinct preceding values."""

    def local(self, row_window, rank_window):
        return F.dense_rank().over(rank_window)

    def carry(self, summary, slice_window):
        boundary_tie_count = F.sum(
            self.continues_tie(summary, slice_window).cast("int")
        ).over(slice_window)
        return (
            F.sum(summary["last_rank"]).over(_preceding_rows_frame(slice_window))
            - boundary_tie_count
        )

    def combine(self, local, carry):
        return local + F.zeroifnull(carry)


class DistinctCount(_RankWithTies):
    """Number of distinct values in the whole group, computed as its maximum dense rank."""

    def local(self, row_window, rank_window):
        return F.max(F.dense_rank().over(rank_window)).over(
            _full_partition_frame(rank_window)
        )

    def carry(self, summary, slice_window):
        return F.sum(
            summary["last_rank"] - self.continues_tie(summary, slice_window).cast("int")
        ).over(_full_partition_frame(slice_window))

    def combine(self, local, carry):
        return F.coalesce(carry, local)


class Rank(_RankWithTies):
    """Rank with gaps: one plus the number of rows whose value sorts earlier."""

    def local(self, row_window, rank_window):
        return F.rank().over(rank_window)

    def carry(self, summary, slice_window):
        offset = F.coalesce(
            F.sum(summary["rows"]).over(_preceding_rows_frame(slice_window)), F.lit(0)
        )
        has_boundary_tie = self.continues_tie(summary, slice_window)
        last_new_rank = F.when(
            ~has_boundary_tie | (summary["last_rank"] > 1),
            offset + summary["last_rank"],
        )
        first_rank = F.when(
            has_boundary_tie,
            F.max(last_new_rank).over(_preceding_rows_frame(slice_window)),
        ).otherwise(offset + 1)
        return F.struct(offset.alias("offset"), first_rank.alias("first_rank"))

    def combine(self, local, carry):
        return F.coalesce(
            F.when(local == 1, carry["first_rank"]).otherwise(local + carry["offset"]),
            local,
        )


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure. ``group_cols`` must be non-null and ``order_by`` must define a total order.

    The partitioned rows are materialized so that summaries and rows use the same slices even if executors are lost.
    """
    slice_keys = [*group_cols, _SLICE]
    local_window = Window.partitionBy(*slice_keys)
    row_window = local_window.orderBy(*order_by)
    rank_window = local_window.orderBy(order_by[0])
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .withColumn(_POSITION, F.row_number().over(row_window))
        .withColumns(
            {
                name: measure.local(row_window, rank_window)
                for name, measure in measures.items()
            }
        ),
        "ordered",
    )

    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            measure.summary(F.col(name)).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    carry_df = summary_df.select(
        *slice_keys,
        F.count("*").over(_full_partition_frame(slice_window)).alias("_slices"),
        *(
            measure.carry(F.col(name), slice_window).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ),
    ).filter("_slices > 1")

    # Only a slice's first and last group can cross its boundaries, so the broadcast has at most two rows per partition.
    return sliced_df.join(F.broadcast(carry_df), slice_keys, "left").select(
        *df.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number in the given total order, with a single shuffle. Also return the row count."""
    sliced_df = _materialize_sorted_slices(df, order_by)
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    *starts, end = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = {
        slice_id: start - first_position
        for (slice_id, first_position, _), start in zip(slice_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    numbered_df = sliced_df.withColumn(
        output_col, F.expr(f"{_POSITION} + array({offsets_sql})[{_SLICE}]")
    )
    return numbered_df.drop(_SLICE, _POSITION), end - 1


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, with a single shuffle.

    Group keys must be non-null and low-cardinality, such as cohorts.
    """
    slice_keys = [*group_cols, _SLICE]
    sliced_df = _materialize_sorted_slices(df, [*group_cols, *order_by])
    slice_stats_df = sliced_df.groupBy(*slice_keys).agg(
        F.min(_POSITION).alias("_first"), F.count("*").alias("_rows")
    )
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(
            _preceding_rows_frame(Window.partitionBy(*group_cols).orderBy(_SLICE))
        )
    )
    offsets_df = slice_stats_df.select(
        *slice_keys, (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    return sliced_df.join(F.broadcast(offsets_df), slice_keys).select(
        *df.columns, F.expr(f"{_POSITION} + _shift AS {output_col}")
    )


def _materialize_sorted_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        ),
        "numbered",
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_partition_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

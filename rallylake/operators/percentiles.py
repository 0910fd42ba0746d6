"""Exact percentiles and medians within groups of any size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import comparable_measure
from rallylake.operators.ordering import (
    DenseRank,
    DistinctCount,
    GroupSum,
    Rank,
    SumBefore,
    with_window_measures,
)
from rallylake.sources.scratch import materialize, create_literal_df


def distinct_percentiles(
    rows: DataFrame, groups: Sequence[str], key: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its percentile rank (0 to 100) among the *distinct* non-null values of its group.

    Tied rows share one dense rank. A group's only distinct value gets 100, and nulls stay null.
    """
    ranked_df = with_window_measures(
        _unpivot(rows, measures).withColumn("_known", F.isnotnull("_value")),
        [*groups, "_measure", "_known"],
        ["_value", key],
        _step=DenseRank("_value"),
        _steps=DistinctCount("_value"),
    )
    percentile_sql = "CASE WHEN NOT _known THEN NULL WHEN _steps = 1 THEN 100D ELSE 100D * (_step - 1) / (_steps - 1) END"
    return _pivot(ranked_df, rows.columns, measures, percentile_sql)


def rank_percentiles(
    rows: DataFrame, groups: Sequence[str], key: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with the percentage of the group's other *rows* that have a lower or null value.

    Nulls stay null, except that a single-row group always gets 100.
    """
    ranked_df = with_window_measures(
        _unpivot(rows, measures),
        [*groups, "_measure"],
        [F.asc_nulls_first("_value"), key],
        _place=Rank("_value"),
        _peers=GroupSum(F.lit(1)),
    )
    percentile_sql = "CASE WHEN _peers = 1 THEN 100D WHEN _value IS NOT NULL THEN 100D * (_place - 1) / (_peers - 1) END"
    return _pivot(ranked_df, rows.columns, measures, percentile_sql)


def weighted_medians(
    counts_df: DataFrame, groups: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the ``median`` of each group, given one row per distinct non-null value and its frequency."""
    cumulative_df = with_window_measures(
        counts_df,
        groups,
        [value_col],
        _below=SumBefore(weight_col),
        _all=GroupSum(weight_col),
    )
    middle_values_df = cumulative_df.filter(
        f"2 * _below <= _all AND 2 * (_below + {weight_col}) >= _all"
    )
    return middle_values_df.groupBy(*groups).agg(F.avg(value_col).alias("median"))


def interpolated_percentiles(
    rows: DataFrame, value_col: str, **quantiles: float
) -> DataFrame:
    """Return one row with the non-null ``value_count`` and the exact value of each named quantile.

    A percentile between two adjacent values is interpolated linearly. Only distinct values are sorted.
    """
    counts_df = (
        rows.filter(f"{value_col} IS NOT NULL")
        .groupBy(F.lit(0).alias("_table"), value_col)
        .count()
    )
    cumulative_df = with_window_measures(
        counts_df,
        ["_table"],
        [value_col],
        _below=SumBefore("count"),
        _all=GroupSum("count"),
    )

    def build_percentile_sql(quantile: float) -> str:
        position = f"{quantile}D * (_all - 1)"
        low, high = (
            f"max({value_col}) FILTER (WHERE _below <= {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + max({position} - floor({position})) * ({high} - {low})"

    return cumulative_df.selectExpr(
        "coalesce(max(_all), 0) AS value_count",
        *(
            f"{build_percentile_sql(quantile)} AS {name}"
            for name, quantile in quantiles.items()
        ),
    )


def medians_before_cutoffs(
    rows: DataFrame, period_col: str, value_col: str, cutoffs: Sequence[date]
) -> dict[date, float]:
    """Return the median of the non-null values in all periods before each cutoff, omitting cutoffs with no values.

    Values are range-partitioned and counted per range and period. The counts identify the range containing each
    median, and only that range is read for it, which avoids a cross join of rows and cutoffs.
    """
    counts_df = (
        rows.groupBy(F.col(value_col).alias("value"), F.col(period_col).alias("period"))
        .count()
        .dropna()
    )
    partitioned_df = materialize(
        counts_df.repartitionByRange("value").withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    range_period_counts = sorted(
        partitioned_df.groupBy("range", "period").sum("count").collect()
    )
    median_ranges = []
    for cutoff in cutoffs:
        range_sizes = Counter()
        for range_id, day, count in range_period_counts:
            range_sizes[range_id] += count if day < cutoff else 0
        total = range_sizes.total()
        for (range_id, size), preceding_count in zip(
            range_sizes.items(), accumulate(range_sizes.values(), initial=0)
        ):
            if size and 2 * preceding_count <= total <= 2 * (preceding_count + size):
                median_ranges.append((cutoff, range_id, preceding_count, total))

    median_ranges_df = create_literal_df(
        rows.sparkSession,
        median_ranges,
        "cutoff date, range int, below long, total long",
    )
    value_window = Window.partitionBy("cutoff", "range").orderBy("value")
    cumulative_df = (
        partitioned_df.filter(
            F.col("range").isin({range_id for _, range_id, _, _ in median_ranges})
        )
        .join(median_ranges_df, "range")
        .filter("period < cutoff")
        .groupBy(*median_ranges_df.columns, "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("up_to", F.col("below") + F.sum("count").over(value_window))
    )
    middle_values_df = cumulative_df.filter(
        "2 * (up_to - count) <= total AND total <= 2 * up_to"
    )
    return dict(middle_values_df.groupBy("cutoff").avg("value").collect())


def _unpivot(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per measure, so that all measures are ranked in a single pass."""
    values = F.posexplode(F.array(*measures)).alias("_measure", "_value")
    return (
        rows.select("*", values)
        .drop(*measures)
        .withColumn("_value", comparable_measure("_value"))
    )


def _pivot(
    ranked_df: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    percentile_sql: str,
) -> DataFrame:
    agg_exprs = (
        F.expr(f"max(if(_measure = {index}, _percentile, NULL)) AS {name}")
        for index, name in enumerate(measures)
    )
    group_cols = [name for name in columns if name not in measures]
    return (
        ranked_df.withColumn("_percentile", F.expr(percentile_sql))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .select(*columns)
    )

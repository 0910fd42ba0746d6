"""Primary and foreign key checks. Rows are pre-aggregated by key, which reduces a hot key to a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_SIZE = 10


def compute_key_stats(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``null_key_rows``, ``duplicate_keys`` and their total ``duplicate_rows``."""
    return _count_rows_per_key(df, key_columns).selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies) FILTER (WHERE incomplete), 0) AS null_key_rows",
        "count_if(copies > 1 AND NOT incomplete) AS duplicate_keys",
        "coalesce(sum(copies) FILTER (WHERE copies > 1 AND NOT incomplete), 0) AS duplicate_rows",
    )


def sample_keys(df: DataFrame, key_columns: Sequence[str]) -> str:
    """Return the ten smallest keys as a comma-separated string, for use as examples in a data quality finding."""
    sample_rows = (
        df.select(*key_columns).orderBy(*key_columns).limit(SAMPLE_SIZE).collect()
    )
    return ",".join(":".join(map(str, row)) for row in sample_rows)


def sample_invalid_keys(df: DataFrame, key_columns: Sequence[str]) -> str:
    """Return the smallest null or duplicate keys as a comma-separated string."""
    return sample_keys(
        _count_rows_per_key(df, key_columns).filter("incomplete OR copies > 1"),
        key_columns,
    )


def count_orphan_rows(
    child_df: DataFrame,
    foreign_key: Sequence[str],
    parent_df: DataFrame,
    parent_key: Sequence[str],
    skip_nulls: bool = True,
) -> DataFrame:
    """Return one row with ``checked_rows``, the ``orphan_rows`` that match no parent, and distinct ``orphan_keys``.

    A foreign key containing a null is skipped if ``skip_nulls`` is set, and is an orphan otherwise. Any key columns are
    supported; for a single id column, :func:`rallylake.operators.id_sets.count_orphans` shuffles far less.
    """
    checked_df = child_df.dropna(subset=list(foreign_key)) if skip_nulls else child_df
    reference_counts_df = checked_df.groupBy(*foreign_key).agg(
        F.count("*").alias("_rows")
    )
    parent_keys_df = (
        parent_df.select(*parent_key)
        .toDF(*foreign_key)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return reference_counts_df.join(
        parent_keys_df, list(foreign_key), "left"
    ).selectExpr(
        "coalesce(sum(_rows), 0) AS checked_rows",
        "coalesce(sum(_rows) FILTER (WHERE _known IS NULL), 0) AS orphan_rows",
        "count_if(_known IS NULL) AS orphan_keys",
    )


def sample_keys_per_group(
    counts_df: DataFrame, group_columns: Sequence[str], repeats: bool = False
) -> DataFrame:
    """Return each group's ten smallest non-null ``key`` values as a comma-separated ``sample_keys`` column.

    ``counts_df`` has one row per group and key. If ``repeats`` is set, each key is listed up to ``copies`` times. Keys
    are limited to ten per group before they are shuffled or collected.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY key NULLS LAST)"
    )
    repeat_count_sql = f"int(least(copies, {SAMPLE_SIZE if repeats else 1}))"
    sorted_keys_sql = f"flatten(sort_array(collect_list(array_repeat(key, {repeat_count_sql})) FILTER (WHERE key IS NOT NULL)))"
    sample_sql = f"array_join(CAST(slice({sorted_keys_sql}, 1, {SAMPLE_SIZE}) AS array<string>), ',')"
    smallest_keys_df = counts_df.withColumn("_place", row_number).filter(
        f"_place <= {SAMPLE_SIZE}"
    )
    return smallest_keys_df.groupBy(*group_columns).agg(
        F.expr(f"{sample_sql} AS sample_keys")
    )


def count_failures(checks_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate rows with a ``key`` and a ``failed`` flag into ``evaluated``, ``failed`` and ``sample_keys`` per group.

    Keys of passing rows are set to null so that they combine map-side. One shuffle feeds both the totals and samples.
    """
    is_failed = F.col("failed").eqNullSafe(True)
    grouped = checks_df.groupBy(
        *group_columns,
        is_failed.alias("broken"),
        F.when(is_failed, F.col("key")).alias("key"),
    )
    counts_df = grouped.agg(F.count("*").alias("copies"))
    totals_df = counts_df.groupBy(*group_columns).agg(
        F.expr("sum(copies) AS evaluated"),
        F.expr("sum(if(broken, copies, 0)) AS failed"),
    )
    return totals_df.join(
        sample_keys_per_group(counts_df, group_columns, repeats=True),
        list(group_columns),
    )


def _count_rows_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in key_columns))
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("incomplete", has_null_key)
    )

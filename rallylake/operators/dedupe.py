"""Deterministic deduplication by key for records that have no version or timestamp.

The *best* row has the fewest nulls. Ties are broken by comparing columns left to right, ascending with nulls last, so
the result never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import join_dimension

_SALTS_PER_PARTITION = 4


def select_best_rows(
    df: DataFrame, key: str, compare_columns: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the best row per non-null key, ranked on ``compare_columns``, with ``summed`` columns totalled per key.

    Partial aggregation means a hot key shuffles only one row per input partition.
    """
    passthrough_columns = [
        name for name in df.columns if name not in (key, *compare_columns, *summed)
    ]
    best_row = F.expr(
        f"min(struct({', '.join([_preference_sort_keys(compare_columns), *passthrough_columns])})) AS _best"
    )
    grouped_df = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(best_row, *(F.sum(name).alias(name) for name in summed))
    )
    return grouped_df.selectExpr(
        *(name if name in (key, *summed) else f"_best.{name}" for name in df.columns)
    )


def count_distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with its count (``copies``) and whether its key is duplicated or null (``contested``).

    Duplicate keys are detected from the key column alone, so only their rows need to be compared and later ranked.
    A shuffle hash join avoids sorting the full rows.
    """
    duplicate_keys_df = (
        df.groupBy(key)
        .agg(F.expr("count(*) > 1 AS contested"))
        .filter("contested")
        .hint("shuffle_hash")
    )
    flagged_df = join_dimension(df, duplicate_keys_df, key).withColumn(
        "contested", F.coalesce("contested", F.isnull(key))
    )
    versions_df = (
        flagged_df.filter("contested")
        .groupBy(*df.columns, "contested")
        .agg(F.count("*").alias("copies"))
    )
    return versions_df.unionByName(
        flagged_df.filter("NOT contested").withColumn("copies", F.lit(1))
    )


def flag_best_rows(
    df: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    is_eligible: Column,
    flag_column: str,
) -> DataFrame:
    """Set ``flag_column`` on the best eligible row of each key, keeping all rows. Input rows must be distinct.

    Rows are ranked within each salted key first, then only the top row of each salt is ranked by the key itself. This
    spreads a hot or null key across all tasks in both passes.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def is_top_ranked(partition_by: str) -> Column:
        return F.expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {_preference_sort_keys(compare_columns)}) = 1"
        )

    return (
        df.withColumns(
            {
                "_eligible": is_eligible,
                "_salt": F.expr(
                    f"pmod(xxhash64({', '.join(compare_columns)}), {num_salts})"
                ),
            }
        )
        .withColumn(
            "_finalist", F.col("_eligible") & is_top_ranked(f"{key}, _eligible, _salt")
        )
        .withColumn("_salt", F.expr("if(_finalist, -1, _salt)"))
        .withColumn(flag_column, F.col("_finalist") & is_top_ranked(f"{key}, _salt"))
        .drop("_eligible", "_salt", "_finalist")
    )


def _preference_sort_keys(compare_columns: Sequence[str]) -> str:
    """Return the SQL sort expressions that order the best row first."""
    null_count = " + ".join(f"int({name} IS NULL)" for name in compare_columns)
    return ", ".join(
        [null_count, *(f"{name} IS NULL, {name}" for name in compare_columns)]
    )

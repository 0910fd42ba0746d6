"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ExpandedKey(list):
    """Join key columns of exploded rows (for example, one row per month). Joins on such a key never broadcast.

    Spark estimates exploded data at its source's row count, and once materialized it compresses to almost nothing.
    Either underestimate would trigger a broadcast that collects tens of millions of rows on the driver.
    """


def prepare_join_side(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Add a sort-merge join hint if the join key is an :class:`ExpandedKey`."""
    return df.hint("merge") if isinstance(on, ExpandedKey) else df


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a dimension that is unique on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A dimension
    just grouped by the key would skip its shuffle, so its first key column (numeric, string or binary) is rewritten as
    an equivalent expression. It is non-nullable, so Spark infers no new filter that would prevent shuffle reuse.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    key_expr = F.expr(
        f"coalesce({first_key}, CAST('0' AS {dimension_df.schema[first_key].dataType.simpleString()}))"
    )
    dimension_df = dimension_df.filter(f"{first_key} IS NOT NULL").withColumn(
        first_key, key_expr
    )
    return df.join(prepare_join_side(dimension_df, on), [first_key, *other_keys], how)


def left_join_all(
    df: DataFrame, on: str | Sequence[str], *other_dfs: DataFrame
) -> DataFrame:
    """Left-join DataFrames that are all unique on the same join key and therefore share one partitioning."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return reduce(
        lambda left, right: left.join(prepare_join_side(right, on), join_keys, "left"),
        other_dfs,
        df,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)

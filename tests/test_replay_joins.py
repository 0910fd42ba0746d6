"""Rows replicated per as-of date must not be broadcast through the driver, regardless of Spark's size estimate."""

from datetime import date

import pytest

from rallylake.gold.as_of import AsOf, MonthEnds
from rallylake.operators.joins import left_join_all, join_dimension
from tests.support import get_executed_plan

LAST_DAY = date(2025, 12, 20)


@pytest.mark.parametrize(
    "as_of, days", [(MonthEnds(LAST_DAY, date(2024, 1, 1)), 24), (AsOf(LAST_DAY), 1)]
)
def test_broadcast_join_is_used_only_for_single_as_of_date(spark, as_of, days):
    df = as_of.each(spark.range(50))
    join_key = as_of.key("id")
    for joined_df in (
        left_join_all(df, join_key, df),
        join_dimension(df, df, join_key, "inner"),
    ):
        assert ("Broadcast" in get_executed_plan(joined_df)) == (days == 1)
        assert joined_df.count() == 50 * days

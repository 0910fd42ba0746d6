"""Compare month-end rolling measures with a brute-force calculation of each month."""

import random
from datetime import date, timedelta
from statistics import linear_regression

import pytest

from rallylake.gold.as_of import AsOf, MonthEnds
from rallylake.gold.player_features import assessment_trends, development
from rallylake.gold.trends import RollingMeasure
from rallylake.sources.scratch import create_literal_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    measure_shuffle_writes,
)
from tests.test_sliding_totals import FIRST, LAST, month_ends

SCHEMA = "player_id long, day date, points double"
MEASURES = {
    "recent": RollingMeasure("1L", "sum", 90),
    "least": RollingMeasure("points", "min", 180),
    "best_before": RollingMeasure("points", "max", min_age=180),
    "last_quarter": RollingMeasure("points", "sum", 180, 91),
    "slope": RollingMeasure("points", "slope", 180),
}


def compute_expected_trends(rows, as_of_dates):
    for player_id in {row[0] for row in rows}:
        for day in as_of_dates:
            facts = [
                ((day - event_date).days, points)
                for key, event_date, points in rows
                if key == player_id and event_date and event_date <= day
            ]
            non_null_facts = [
                (age, points) for age, points in facts if points is not None
            ]
            trend_series = [
                (-age, points) for age, points in non_null_facts if age <= 180
            ]
            prior_quarter_points = [
                points for age, points in non_null_facts if 91 <= age <= 180
            ]
            if facts:
                yield {
                    "player_id": player_id,
                    "as_of_date": day,
                    "recent": sum(age <= 90 for age, _ in facts) or None,
                    "least": min((points for _, points in trend_series), default=None),
                    "best_before": max(
                        (points for age, points in non_null_facts if age >= 180),
                        default=None,
                    ),
                    "last_quarter": (
                        sum(prior_quarter_points) if prior_quarter_points else None
                    ),
                    "slope": (
                        30 * linear_regression(*zip(*trend_series)).slope
                        if len(dict(trend_series)) > 1
                        else None
                    ),
                }


@pytest.fixture(scope="module")
def rows():
    """Generate rows skewed toward one player, with dates on every window boundary and in mistyped years."""
    rng = random.Random(8)
    as_of_dates = month_ends(FIRST, LAST)
    boundary_dates = [
        end - timedelta(age + offset)
        for end in as_of_dates[7:]
        for age in (0, 90, 180)
        for offset in (-1, 0, 1)
    ]
    days = [
        None,
        *[date(1624, 5, 1), date(2205, 1, 1)] * 8,
        *boundary_dates,
        *(FIRST + timedelta(n) for n in range(-40, 40)),
    ]
    player_ids = [*[0] * 30, *range(40)]
    points = [None, 4.1, 4.1, *(rng.uniform(1, 8) for _ in range(9))]
    return [tuple(map(rng.choice, (player_ids, days, points))) for _ in range(700)]


def test_monthly_rolling_measures_match_brute_force(spark, rows):
    facts_df = create_literal_df(spark, rows, SCHEMA)
    monthly_df = MonthEnds(LAST, FIRST).measures(
        facts_df, "day", ["player_id"], **MEASURES
    )
    assert_same_rows(
        collect_records(monthly_df),
        compute_expected_trends(rows, month_ends(FIRST, LAST)),
    )
    latest_df = AsOf(LAST).measures(facts_df, "day", ["player_id"], **MEASURES)
    assert_same_rows(
        collect_records(latest_df),
        compute_expected_trends(rows, [LAST]),
        ignore=["as_of_date"],
    )


def test_facts_from_skipped_months_count_toward_later_months(spark, rows):
    selected_months = MonthEnds(
        LAST, FIRST, only=(date(2024, 2, 1), date(2025, 6, 1), LAST.replace(day=1))
    )
    actual_df = selected_months.measures(
        create_literal_df(spark, rows, SCHEMA), "day", ["player_id"], **MEASURES
    )
    assert_same_rows(
        collect_records(actual_df),
        compute_expected_trends(rows, [date(2024, 2, 29), date(2025, 6, 30), LAST]),
    )


def test_skewed_player_is_aggregated_by_day_before_shuffle(spark):
    facts_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "0L AS player_id",
        "date_add(DATE '2024-01-01', int(id % 500)) AS day",
        "id % 500 / 30 AS points",
    )
    monthly_df = MonthEnds(LAST, FIRST).measures(
        facts_df, "day", ["player_id"], **MEASURES
    )
    plan, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: get_executed_plan(monthly_df)
    )
    assert shuffled_rows <= 3 * 500 and "Join" not in plan
    assert [row.slope for row in monthly_df.collect() if row.recent] == pytest.approx(
        [1] * 19
    )


@pytest.mark.parametrize("day", [date(2024, 9, 30), LAST])
def test_backfilled_trends_and_development_match_point_in_time_run(spark, rows, day):
    facts_df = create_literal_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], f"id long, {SCHEMA}"
    )
    players_df = facts_df.selectExpr(
        "player_id", "DATE '2024-03-01' AS start_date"
    ).distinct()
    assessments_df = facts_df.selectExpr(
        "id",
        "player_id",
        "day AS assessment_date",
        "points AS assessment_value",
        "id / 700 AS confidence_score",
    )
    history_df = (
        facts_df.dropna()
        .groupBy("player_id", "day")
        .sum("points")
        .toDF("player_id", "rating_date", "rating")
    )
    history_df = history_df.selectExpr("*", "unix_date(rating_date) AS match_count")

    def build_features(as_of: AsOf):
        trends_df = assessment_trends(players_df, assessments_df, as_of)
        return trends_df.join(
            development(trends_df, history_df, players_df, as_of),
            as_of.key("player_id"),
        )

    backfilled_df = build_features(MonthEnds(LAST, FIRST)).filter(
        f"as_of_date = DATE '{day}'"
    )
    assert_same_rows(
        collect_records(backfilled_df),
        collect_records(build_features(AsOf(day))),
        ignore=["as_of_date"],
    )

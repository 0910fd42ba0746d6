"""Compare month-end evidence window aggregates with a brute-force calculation of each window."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, pstdev

import pytest

from rallylake.gold.as_of import (
    WINDOWS,
    AsOf,
    MonthEnds,
    MergeableAggregate,
    count_where,
)
from rallylake.gold.form import compute_point_share_stats
from rallylake.gold.player_features import form_features
from rallylake.sources.scratch import create_literal_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    measure_shuffle_writes,
)

FIRST, LAST = date(2024, 1, 1), date(2026, 8, 20)
SCHEMA = "player_id long, match_date date, points double"
TOTALS = {
    "matches": count_where(),
    "total": MergeableAggregate("points"),
    "least": MergeableAggregate("points", "min"),
    "latest": MergeableAggregate("match_date", "max"),
    "weight": MergeableAggregate("1D", half_life_days=60),
}


def month_ends(first: date, last: date) -> list[date]:
    days = (first + timedelta(offset) for offset in range((last - first).days))
    return [*(day for day in days if (day + timedelta(1)).day == 1), last]


def compute_expected_totals(rows, as_of_dates):
    facts_by_window = defaultdict(list)
    for player_id, match_date, points in rows:
        for day in as_of_dates:
            for window, lookback in WINDOWS.items():
                if (
                    match_date
                    and match_date <= day
                    and (lookback is None or (day - match_date).days <= lookback)
                ):
                    facts_by_window[player_id, window, day].append((match_date, points))
    for (player_id, window, day), facts in facts_by_window.items():
        points = [value for _, value in facts if value is not None]
        yield {
            "player_id": player_id,
            "evidence_window": window,
            "as_of_date": day,
            "matches": len(facts),
            "total": sum(points) if points else None,
            "least": min(points, default=None),
            "latest": max(match_date for match_date, _ in facts),
            "weight": sum(
                0.5 ** ((day - match_date).days / 60) for match_date, _ in facts
            ),
        }


@pytest.mark.parametrize(
    "first", [FIRST, date(1968, 10, 5)], ids=["within an era", "across eras"]
)
def test_monthly_window_totals_match_brute_force(spark, first):
    rng = random.Random(3)
    last = first + (LAST - FIRST)
    as_of_dates = month_ends(first, last)
    boundary_dates = [
        end - timedelta(lookback + offset)
        for end in as_of_dates[13:]
        for lookback in (0, 90, 180, 365)
        for offset in (0, 1)
    ]
    days = [
        None,
        last + timedelta(1),
        *boundary_dates,
        *(first + timedelta(rng.randrange(960)) for _ in range(150)),
    ]
    player_ids = [*[0] * 40, *range(40)]
    rows = [
        (rng.choice(player_ids), rng.choice(days), rng.choice([None, rng.random()]))
        for _ in range(600)
    ]
    # Subtracting this value when it leaves the window would lose the small values to catastrophic cancellation.
    rows.append((0, first + timedelta(40), 1e300))

    actual_df = MonthEnds(last, first).window_totals(
        create_literal_df(spark, rows, SCHEMA), ["player_id"], **TOTALS
    )
    assert_same_rows(
        collect_records(actual_df), compute_expected_totals(rows, as_of_dates)
    )


def test_fact_version_counts_only_within_its_validity_interval(spark):
    revision_date = date(2024, 3, 10)
    versions = [
        (1, FIRST, 1.0, None, revision_date),
        (1, FIRST, 10.0, revision_date, None),
        (1, FIRST, 100.0, None, None),
    ]
    facts_df = create_literal_df(
        spark, versions, f"{SCHEMA}, known_from date, known_before date"
    )
    totals_df = MonthEnds(date(2024, 4, 30), FIRST).window_totals(
        facts_df, ["player_id"], total=MergeableAggregate("points")
    )
    recent_df = totals_df.filter("evidence_window = 'trailing_90'").selectExpr(
        "month(as_of_date)", "total"
    )
    assert dict(recent_df.collect()) == {1: 101, 2: 101, 3: 110}


def test_fact_emits_two_changes_per_bounded_window_but_shuffles_as_one_row(spark):
    months = MonthEnds(LAST, FIRST)
    facts_df = spark.range(1000).selectExpr(
        "id AS player_id", "DATE '2024-02-01' AS match_date", "1D AS points"
    )
    change_counts_df = (
        months.window_changes(facts_df, {"points": MergeableAggregate("points")})
        .groupBy("evidence_window")
        .count()
    )
    assert dict(change_counts_df.collect()) == {
        window: 2000 if lookback else 1000 for window, lookback in WINDOWS.items()
    }

    totals_df = months.window_totals(facts_df, ["player_id"], **TOTALS)
    plan, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: get_executed_plan(totals_df)
    )
    assert shuffled_rows <= 2 * 1000 and len(re.findall(r"\bSort \[", plan)) == 2


def compute_expected_spreads(rows, as_of_dates):
    facts_by_window = defaultdict(list)
    for player_id, match_date, share, won, known_from, known_before in rows:
        for day in as_of_dates:
            is_known = match_date and max(
                match_date, known_from or match_date
            ) <= day < (known_before or date.max)
            for window, lookback in WINDOWS.items():
                if is_known and (
                    lookback is None or (day - match_date).days <= lookback
                ):
                    facts_by_window[player_id, window, day].append((share, won))
    for (player_id, window, day), facts in facts_by_window.items():
        shares = sorted(share for share, _ in facts if share is not None)
        yield {
            "player_id": player_id,
            "evidence_window": window,
            "as_of_date": day,
            "match_count": len(facts),
            "win_rate": fmean(won for _, won in facts),
            "share_stddev": pstdev(shares) if shares else None,
            "worst_quartile": (
                fmean(shares[: (len(shares) + 3) // 4]) if shares else None
            ),
        }


def test_monthly_point_share_stats_match_brute_force(spark):
    rng = random.Random(6)
    as_of_dates = month_ends(FIRST, LAST)
    boundary_dates = [
        end - timedelta(lookback + offset)
        for end in as_of_dates[13:]
        for lookback in (0, 90, 180, 365)
        for offset in (-1, 0, 1)
    ]
    days = [
        None,
        *boundary_dates,
        *(FIRST + timedelta(rng.randrange(960)) for _ in range(100)),
    ]
    player_ids = [*[0] * 30, *range(60)]
    shares = [None, *(points / 12 for points in range(13))]
    validity_bounds = [*[None] * 900, *days]
    column_choices = (
        player_ids,
        days,
        shares,
        [True, False],
        validity_bounds,
        validity_bounds,
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(500)]
    schema = "player_id long, match_date date, point_share double, won boolean, known_from date, known_before date"
    matches_df = create_literal_df(spark, rows, schema)

    monthly_df = compute_point_share_stats(
        matches_df, "player_id", MonthEnds(LAST, FIRST)
    ).filter("match_count > 0")
    assert_same_rows(
        collect_records(monthly_df), compute_expected_spreads(rows, as_of_dates)
    )
    latest_df = compute_point_share_stats(matches_df, "player_id", AsOf(LAST))
    assert_same_rows(
        collect_records(latest_df),
        compute_expected_spreads([(*row[:4], None, None) for row in rows], [LAST]),
        ["as_of_date"],
    )


def test_bins_are_aggregated_before_expanding_to_months(spark):
    matches_df = spark.range(1000).selectExpr(
        "id % 10 AS player_id",
        "date_add(DATE '2024-01-01', int(id % 700)) AS match_date",
        "id / 1000 AS point_share",
    )
    stats_df = compute_point_share_stats(
        matches_df.selectExpr("*", "true AS won"), "player_id", MonthEnds(LAST, FIRST)
    )
    plan, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: get_executed_plan(stats_df)
    )
    assert shuffled_rows <= 2 * len(WINDOWS) * 1000 and "Window" not in plan


def test_mistyped_future_year_does_not_affect_earlier_months(spark):
    def build_features(rows, as_of):
        matches_df = create_literal_df(
            spark, rows, "player_id long, match_date date, won boolean"
        ).selectExpr(
            "*",
            "1500D opponent_rating",
            "0.5D expected",
            "0.5D point_share",
            "2 games_won",
            "1 games_lost",
        )
        return form_features(
            matches_df.select("player_id").distinct(), matches_df, as_of
        )

    rng = random.Random(4)
    rows = [
        (rng.randrange(3), FIRST + timedelta(rng.randrange(400)), rng.random() < 0.5)
        for _ in range(90)
    ]
    end_date = date(2025, 2, 28)
    mistyped_date = date(2205, 1, 15)
    baseline_df = build_features(rows, MonthEnds(end_date, FIRST))
    with_typo_df = build_features(
        [*rows, (0, mistyped_date, True)], MonthEnds(mistyped_date, FIRST)
    )

    assert_same_rows(
        collect_records(with_typo_df.filter("as_of_date <= DATE '2025-02-28'")),
        collect_records(baseline_df),
    )
    last_month_rows = collect_records(
        baseline_df.filter("as_of_date = DATE '2025-02-28'").drop("as_of_date")
    )
    assert_same_rows(
        last_month_rows, collect_records(build_features(rows, AsOf(end_date)))
    )
    assert all(row["weighted_win_rate"] is not None for row in last_month_rows)
    assert (
        with_typo_df.filter("year(as_of_date) = 2205 AND player_id = 0")
        .first()
        .weighted_win_rate
        == 1
    )

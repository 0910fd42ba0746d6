"""Test form, confidence, eligibility, penalties and tie-breaking against hand-calculated values."""

from datetime import date, timedelta

import pytest

from rallylake.functions.calendar import day_literal
from rallylake.gold import (
    confidence,
    player_features,
    player_scores,
    selection,
    team_scores,
)
from rallylake.gold.as_of import AsOf
from rallylake.gold.method import ScoringConfig, Seats
from rallylake.sources.scratch import create_literal_df

DAY = date(2025, 6, 30)
AS_OF = AsOf(DAY)


def days_ago(days: int) -> date:
    return DAY - timedelta(days)


def index_by_first_column(df, *columns) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.select(*columns).collect()}


def test_form_features_respect_window_boundaries(spark):
    matches_df = create_literal_df(
        spark,
        [
            (1, days_ago(30), True, 2, 1, 0.6, 1600.0, 0.4),
            (1, days_ago(90), False, 0, 2, 0.3, None, 0.5),
        ]
        + [
            (1, days_ago(91), False, 0, 1, None, 1400.0, 0.9),
            (1, days_ago(-1), True, 1, 0, 1.0, 1000.0, 1.0),
        ],
        "player_id long, match_date date, won boolean, games_won long, games_lost long, point_share double, "
        "opponent_rating double, expected double",
    )
    features_df = player_features.form_features(
        create_literal_df(spark, [(1,)], "player_id long"), matches_df, AS_OF
    )
    features_by_window = index_by_first_column(features_df.drop("player_id"), "*")
    assert features_by_window["trailing_90"] == pytest.approx(
        (2, 1, 0.5, 0.4, 0.45, 1600, 0.05, 1, 0, 2 / 3)
    )
    assert features_by_window["career"][:9] == pytest.approx(
        (3, 1, 1 / 3, 1 / 3, 0.45, 1500, 1 / 3 - 0.6, 1, 0.5)
    )


def test_player_confidence_at_band_boundaries(spark):
    players = [(n, None if n == 4 else "Pat", "USA") for n in range(1, 8)]
    activity_by_player = {
        1: (5, 90, 5),
        2: (5, 91, 5),
        3: (2, 91, 2),
        4: (5, 0, 5),
        5: (4, 0, 2),
        6: (5, 0, 2),
    }
    sides = [
        (
            player,
            0,
            days_ago(age_days),
            0.5,
            9 if match_index < resolved_count else None,
        )
        for player, (
            match_count,
            age_days,
            resolved_count,
        ) in activity_by_player.items()
        for match_index in range(match_count)
    ]
    confidence_df = confidence.player_confidence(
        create_literal_df(
            spark, players, "player_id long, name string, country string"
        ),
        create_literal_df(
            spark,
            sides,
            "player_one long, player_two long, match_date date, point_share double, resolved_team_id long",
        ),
        create_literal_df(
            spark,
            [(n, DAY, DAY) for n in range(1, 7)],
            "player_id long, start_date date, end_date date",
        ),
        create_literal_df(
            spark, [(1, 0.5), (2, 0.5)], "player_id long, latest_confidence double"
        ),
        AS_OF,
        day_literal(DAY),
    )
    assert index_by_first_column(confidence_df, "player_id", "score", "band") == {
        1: (100, "HIGH"),
        2: (92, "HIGH"),
        3: (84.75, "MODERATE"),
        4: (88.5, "CRITICAL"),
        5: (93.25, "HIGH"),
        6: (pytest.approx(94.55), "CRITICAL"),
        7: (35.25, "CRITICAL"),
    }


def test_eligibility_depends_on_roster_and_evidence(spark):
    active_periods = {7: (None, DAY), 8: (days_ago(-1), None)}
    teams = [
        (n, "USA", "MENS", "ACTIVE", *active_periods.get(n, (DAY, days_ago(-1))))
        for n in range(1, 9)
    ]
    rosters = {1: (1, 2), 2: (1, 2), 3: (1, 3), 4: (1, 2, 3), 5: (1, 4), 6: (1, 2)}
    memberships = [
        (team, player, DAY, DAY, team == 4)
        for team, players in rosters.items()
        for player in players
    ]
    eligibility_df = team_scores.eligibility(
        create_literal_df(
            spark,
            teams,
            "team_id long, country string, category string, team_status string, formation_date date, "
            "dissolution_date date",
        ),
        create_literal_df(
            spark,
            memberships,
            "team_id long, player_id long, joined_date date, left_date date, overlaps_previous boolean",
        ),
        create_literal_df(
            spark,
            enumerate([3, 2, 3, 3, 3, 0], start=1),
            "team_id long, match_count long",
        ),
        create_literal_df(
            spark,
            [(n, "INACTIVE" if n == 4 else "ACTIVE", "USA") for n in range(1, 5)],
            "player_id long, player_status string, country string",
        ),
        create_literal_df(
            spark,
            enumerate(["HIGH", "VERY_HIGH", "MODERATE", "HIGH"], 1),
            "player_id long, band string",
        ),
        AS_OF,
    )
    assert index_by_first_column(
        eligibility_df, "team_id", "eligibility", "reasons"
    ) == {
        1: ("ELIGIBLE", None),
        2: ("REVIEW_REQUIRED", None),
        3: ("REVIEW_REQUIRED", None),
        4: ("INELIGIBLE", "INVALID_MEMBERSHIP_COUNT,AMBIGUOUS_TEAM_COMPOSITION"),
        5: ("INELIGIBLE", "UNKNOWN_PLAYER"),
        6: ("INELIGIBLE", "NO_VALID_TEAM_ID"),
    }


def test_penalties_are_capped_and_reported_as_risks(spark):
    # Each category has one team, so its three percentiles are 100 and confidence is its only signal.
    teams = [
        (1, False, "SUFFICIENT", 59.99996),
        (2, False, "LIMITED", 59.9999),
        (3, True, "NONE", 100.0),
    ]
    null_columns = "partnership", "prediction", "side_confidence", "reliability"
    signals_df = create_literal_df(
        spark,
        teams,
        "team_id long, has_overlap boolean, evidence string, data_confidence double",
    )
    signals_df = signals_df.selectExpr(
        "*",
        "'USA' AS country",
        "string(team_id) AS category",
        "'ELIGIBLE' AS eligibility",
        "2 AS member_count",
        "true AS attributable",
        *(f"0L AS {name}" for name in ("player_one", "player_two")),
        *(f"double(NULL) AS {name}" for name in null_columns),
    )
    empty_players_df = create_literal_df(
        spark, [], "player_id long, current_score double, confidence double"
    )
    scorecards_df = team_scores.scorecards(
        team_scores.place_among_peers(
            signals_df, empty_players_df, AS_OF, ScoringConfig()
        ),
        AS_OF,
        ScoringConfig(),
    )
    assert index_by_first_column(
        scorecards_df, "team_id", "penalty", "final_score", "top_risks"
    ) == {
        1: (0, pytest.approx(94 * 0.8, abs=1e-3), "quality_limitations"),
        2: (
            20,
            pytest.approx(94 * 0.8 - 20, abs=1e-3),
            "limited_evidence,low_confidence,quality_limitations",
        ),
        3: (
            40,
            pytest.approx(60),
            "membership_overlap,no_evidence,non_attributable_history",
        ),
    }


def test_player_score_uses_weighted_average_of_non_null_components(spark):
    measures = (
        "expectation",
        "games",
        "form",
        "schedule",
        "rating",
        "consistency",
        "momentum",
        "headroom",
    )
    schema = ", ".join(
        ["player_id long, country string", *(f"{name}_pct double" for name in measures)]
    )
    percentiles_df = create_literal_df(
        spark, [(1, "USA", None, 20.0, 40.0, None, 39.99996, None, 100.0, 50.0)], schema
    )
    evidence_df = percentiles_df.selectExpr(
        "player_id", "50D AS score", "1D AS rating_slope", "1 AS recent_count"
    )
    scores_df = player_scores.scores(
        percentiles_df, evidence_df, AS_OF, ScoringConfig()
    )
    scorecard = player_scores.with_risks(
        scores_df, evidence_df, evidence_df, AS_OF
    ).first()
    expected_raw = (0.35 * 30 + 0.30 * 40 + 0.10 * 100 + 0.10 * 50) / 0.85
    assert (
        scorecard.performance,
        scorecard.raw_score,
        scorecard.current_score,
    ) == pytest.approx((30, expected_raw, 0.75 * expected_raw))
    assert (scorecard.potential, scorecard.development_candidate) == (
        pytest.approx(75),
        True,
    )
    assert scorecard.strengths == "development,confidence,rating_strength"
    assert (
        scorecard.risks
        == "performance,quality_limitations,limited_development_evidence"
    )


def test_ties_are_broken_by_confidence_then_lowest_id(spark):
    scores = [
        (1, 70.00004, 50.0),
        (2, 70.0, 60.0),
        (3, 70.00001, 60.0),
        (4, 70.0001, 10.0),
        (5, 65.0, 99.0),
    ]
    scorecards_df = create_literal_df(
        spark, scores, "team_id long, final_score double, confidence double"
    ).selectExpr(
        "*", "'USA' AS country", "'MENS' AS category", "'ELIGIBLE' AS eligibility"
    )
    ranked_df = selection.recommendations(scorecards_df, AS_OF, Seats())
    assert index_by_first_column(
        ranked_df,
        "team_rank",
        "team_id",
        "status",
        "alternative_team_id",
        "alternative_gap",
    ) == {
        1: (4, "PRIMARY", 2, pytest.approx(0.0001)),
        2: (2, "ALTERNATE", 4, pytest.approx(0.0001)),
        3: (3, "ALTERNATE", 2, 0),
        4: (1, "WATCHLIST", 3, 0),
        5: (5, "WATCHLIST", 1, pytest.approx(5.00004)),
    }

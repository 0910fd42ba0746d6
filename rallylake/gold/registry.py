"""Feature registry: definitions of the published features and their coverage statistics for a release."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.gold.as_of import CAREER_WINDOW, RECENT_WINDOW
from rallylake.gold.form import MIN_MATCHES_FOR_CONSISTENCY
from rallylake.gold.player_features import TREND_DAYS
from rallylake.gold.products import PUBLISHABLE_PRODUCTS
from rallylake.operators.joins import union_all
from rallylake.sources.scratch import create_literal_df


class Feature(NamedTuple):
    """A feature definition. ``window`` is the lookback window reported if the product has no ``evidence_window``."""

    name: str
    meaning: str
    null_when: str = "there are no matches in the window"
    higher_is_better: bool | None = True
    minimum_matches: int = 1
    window: str = CAREER_WINDOW


def _count(name: str, description: str, window: str = CAREER_WINDOW) -> Feature:
    return Feature(name, description, "never", None, 0, window)


def _assessment_feature(
    name: str, description: str, null_when: str, window: str = CAREER_WINDOW
) -> Feature:
    return Feature(name, description, null_when, True, 0, window)


_TREND_WINDOW = f"trailing_{TREND_DAYS}"
_MATCH_COUNT = _count("match_count", "Matches played")
_WIN_RATE = Feature("win_rate", "Share of matches won")
_SMOOTHED_WIN_RATE = Feature(
    "shrunk_win_rate", "Win rate pulled toward one half while the record is thin"
)
_ABOVE_EXPECTATION = Feature(
    "above_expectation", "Win rate less the mean chance given by the delivered ratings"
)
_SCHEDULE_STRENGTH = Feature(
    "schedule_strength", "Mean rating of the opponents", "no opponent had a rating"
)
_DURATION = Feature(
    "duration_days", "Days from the first match to the last, both included"
)
_CONSISTENCY = Feature(
    "consistency",
    "Winning often and by steady margins, from 0 to 100",
    "there are too few matches",
    minimum_matches=MIN_MATCHES_FOR_CONSISTENCY,
)

FEATURES = {
    "player_form_features": (
        _MATCH_COUNT,
        _count("wins", "Matches won"),
        _WIN_RATE,
        Feature("weighted_win_rate", "Win rate in which recent matches count more"),
        Feature("game_win_rate", "Share of games won", "no game had a winner"),
        Feature(
            "avg_point_share", "Mean share of a match's points", "no points were scored"
        ),
        _SCHEDULE_STRENGTH,
        _ABOVE_EXPECTATION,
        Feature(
            "upset_rate", "Share of wins that came as the underdog", "there are no wins"
        ),
        Feature(
            "favorite_loss_rate",
            "Share of losses that came as the favorite",
            "there are no losses",
            False,
        ),
    ),
    "player_consistency": (
        _MATCH_COUNT,
        Feature(
            "share_stddev",
            "Standard deviation of the share of points",
            "no points were scored",
            False,
        ),
        Feature(
            "worst_quartile",
            "Mean share of points in the worst quarter of matches",
            "no points were scored",
        ),
        _CONSISTENCY,
    ),
    "player_partner_context": (
        _MATCH_COUNT,
        _count("partner_count", "Different partners"),
        Feature(
            "main_partner_share",
            "Share of matches with the most frequent partner",
            higher_is_better=None,
        ),
        Feature(
            "partner_adjusted",
            "Win rate, reduced for few partners",
            "there is no second partner",
            True,
            2,
        ),
    ),
    "assessment_trends": (
        _count("recent_count", "Assessments", _TREND_WINDOW),
        _assessment_feature(
            "latest_value",
            "Value of the latest assessment",
            "there is none, or it has no value",
        ),
        _assessment_feature(
            "latest_confidence",
            "Confidence of the latest assessment",
            "there is none, or it has no confidence",
        ),
        _assessment_feature(
            "value_change",
            "Latest value less the earliest recent one",
            "either is missing",
            _TREND_WINDOW,
        ),
        _assessment_feature(
            "confidence_change",
            "Latest confidence less the earliest recent one",
            "either is missing",
            _TREND_WINDOW,
        ),
        _assessment_feature(
            "value_slope",
            "Trend of the values per 30 days",
            "they lie on fewer than two days",
            _TREND_WINDOW,
        ),
    ),
    "player_development": (
        Feature("change_90", "Rating gained", window=RECENT_WINDOW),
        Feature("change_180", "Rating gained", window=_TREND_WINDOW),
        Feature(
            "change_total",
            "Rating gained since the first day played",
            "fewer than two days were played",
            True,
            2,
        ),
        Feature(
            "rating_slope",
            "Rating trend per 30 days",
            "fewer than two days were played",
            True,
            2,
            _TREND_WINDOW,
        ),
        Feature(
            "experience_growth",
            "Matches added",
            "no match is as old as the window",
            window=_TREND_WINDOW,
        ),
        Feature(
            "days_registered",
            "Days since the first registration",
            "no registration has a date",
            None,
            0,
        ),
        Feature(
            "momentum",
            "Gains in rating, assessments and experience, from 0 to 100",
            "never",
            True,
            0,
            _TREND_WINDOW,
        ),
    ),
    "team_form_features": (
        _MATCH_COUNT,
        _WIN_RATE,
        _SMOOTHED_WIN_RATE,
        _SCHEDULE_STRENGTH,
        _ABOVE_EXPECTATION,
        Feature(
            "close_win_rate",
            "Win rate in matches with a close game",
            "there are no such matches",
        ),
        Feature(
            "decider_win_rate",
            "Win rate in matches with a deciding game",
            "there are no such matches",
        ),
        _CONSISTENCY,
        _DURATION,
        Feature(
            "reliability",
            "Amount of evidence that is the team's own, from 0 to 100",
            "never",
            True,
            0,
        ),
    ),
    "partnership_effectiveness": (
        _MATCH_COUNT,
        _WIN_RATE,
        _SMOOTHED_WIN_RATE,
        _ABOVE_EXPECTATION,
        Feature(
            "synergy",
            "Win rate together less the players' own win rates",
            "neither player is known",
        ),
        _DURATION,
        Feature(
            "idle_days", "Days since the last match together", higher_is_better=False
        ),
    ),
    "partnership_continuity": (
        _count("matches_together", "Matches played as a pair"),
        _count("active_months", "Calendar months with a match as a pair"),
        Feature(
            "longest_break",
            "Most days from one match day to the next",
            "there is one match day",
            False,
            2,
        ),
        Feature(
            "player_one_share",
            "Share of the first player's matches that were with the second",
            "never",
            None,
        ),
        Feature(
            "player_two_share",
            "Share of the second player's matches that were with the first",
            "never",
            None,
        ),
        _count("membership_days", "Days on which some team held both players"),
        Feature("rating_gain", "Rating gained in matches as a pair", "never"),
    ),
}


def compute_feature_coverage(products: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per feature and evidence window, with its definition, non-null coverage and summary statistics."""
    feature_stats = union_all(
        _compute_feature_distributions(product, df) for product, df in products.items()
    )
    registry = create_literal_df(
        feature_stats.sparkSession,
        (
            (name, ",".join(PUBLISHABLE_PRODUCTS[name].key), *feature)
            for name in FEATURES
            for feature in FEATURES[name]
        ),
        "product string, grain string, feature string, meaning string, null_when string, higher_is_better boolean, "
        "minimum_matches int, window string",
    )
    coverage = feature_stats.join(registry, ["product", "feature"])
    return coverage.withColumn(
        "evidence_window", F.coalesce("evidence_window", "window")
    ).drop("window")


def _compute_feature_distributions(product: str, df: DataFrame) -> DataFrame:
    """Compute all feature statistics per window in one aggregation, then unpivot the result to one row per feature."""
    window_col = (
        F.col("evidence_window")
        if "evidence_window" in df.columns
        else F.lit(None).cast("string")
    )
    stats_sql = ", ".join(f"""struct(
            '{name}' AS feature,
            100D * count({name}) / count(*) AS coverage_pct,
            min(double({name})) AS min_value,
            avg(double({name})) AS mean_value,
            max(double({name})) AS max_value
        )""" for name, *_ in FEATURES[product])
    window_stats = df.groupBy(window_col.alias("evidence_window")).agg(
        F.expr("count(*) AS row_count"), F.expr(f"array({stats_sql}) AS measures")
    )
    return window_stats.selectExpr(
        f"'{product}' AS product", "evidence_window", "row_count", "inline(measures)"
    )

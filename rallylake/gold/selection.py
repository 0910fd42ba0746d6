"""Build shortlists, recommendations, sensitivity analysis and explanations from team scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import (
    assign_band,
    round_score,
    sort_names_by_score,
    score_gap,
    share_where,
)
from rallylake.gold.as_of import AsOf
from rallylake.gold.method import SCENARIOS, TEAM_COMPONENTS, Seats
from rallylake.gold.team_scores import final_score
from rallylake.operators.joins import left_join_all
from rallylake.operators.ordering import (
    First,
    GroupSum,
    Next,
    Previous,
    RowNumber,
    add_group_row_number,
    with_window_measures,
)

UNSELECTED_STATUS = "RANKED_CANDIDATE"
EXPLANATION_BANDS = {"HIGH": 80, "MODERATE": 60}

_COHORT_COLUMNS = ("country", "category")


def assign_selection_status(rank_col: str, seats: Seats) -> Column:
    """Map a rank to PRIMARY, ALTERNATE or WATCHLIST, or to ``UNSELECTED_STATUS`` if it exceeds the seat count."""
    min_rank_by_status = {
        UNSELECTED_STATUS: seats.total + 1,
        "WATCHLIST": seats.primary + seats.alternate + 1,
        "ALTERNATE": seats.primary + 1,
    }
    return assign_band(rank_col, min_rank_by_status, "PRIMARY")


def candidates(cards: DataFrame, as_of: AsOf, seats: Seats) -> DataFrame:
    """Return the top ``seats.total`` teams per country and category, including those that need review.

    Spark applies the rank limit to each partition before the shuffle, so this scales to cohorts of any size.
    """
    rank_window = Window.partitionBy(*as_of.key(*_COHORT_COLUMNS)).orderBy(
        *_ranking_order("final_score")
    )
    ranked_df = cards.filter("eligibility <> 'INELIGIBLE'").withColumn(
        "team_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("team_rank") <= seats.total).select(
        *as_of.key("team_id"),
        *_COHORT_COLUMNS,
        F.col("team_rank").cast("long"),
        assign_selection_status("team_rank", seats).alias("tier"),
        "eligibility",
        "final_score",
        "confidence",
    )


def recommendations(cards: DataFrame, as_of: AsOf, seats: Seats) -> DataFrame:
    """Rank eligible teams and add their selection status and score gaps to the leader and the closest alternative.

    ``shortfall`` flags cohorts with fewer eligible teams than seats.
    """
    team_score = F.struct("team_id", "final_score")
    ranked_df = with_window_measures(
        cards.filter("eligibility = 'ELIGIBLE'").select(
            *as_of.key("team_id"), *_COHORT_COLUMNS, "final_score", "confidence"
        ),
        as_of.key(*_COHORT_COLUMNS),
        _ranking_order("final_score"),
        team_rank=RowNumber(),
        top_score=First("final_score"),
        above=Previous(team_score),
        below=Next(team_score),
        teams=GroupSum(F.lit(1)),
    )
    return ranked_df.withColumn("rival", F.coalesce("above", "below")).select(
        *as_of.key("team_id"),
        *_COHORT_COLUMNS,
        "final_score",
        "team_rank",
        assign_selection_status("team_rank", seats).alias("status"),
        score_gap("top_score", "final_score").alias("gap_to_primary"),
        F.col("rival.team_id").alias("alternative_team_id"),
        score_gap("rival.final_score", "final_score").alias("alternative_gap"),
        (F.col("teams") < seats.total).alias("shortfall"),
    )


def sensitivity(placed: DataFrame, as_of: AsOf, seats: Seats) -> DataFrame:
    """Rescore and rerank the eligible teams under every scenario.

    ``stability`` awards up to 50 points for ranking first in every scenario and up to 50 for never changing rank.
    """
    key_cols = as_of.key("team_id")
    weight_cols = {name: f"{name}_weight" for name in TEAM_COMPONENTS}
    stack_args = ", ".join(
        f"'{name}', {', '.join(f'{weight}D' for weight in weights)}"
        for name, weights in SCENARIOS.items()
    )
    scored_df = (
        placed.filter("eligibility = 'ELIGIBLE'")
        .selectExpr(
            "*",
            f"stack({len(SCENARIOS)}, {stack_args}) AS (scenario, {', '.join(weight_cols.values())})",
        )
        .withColumn(
            "scenario_score",
            final_score(
                {name: F.col(weight_col) for name, weight_col in weight_cols.items()}
            ),
        )
        .select(*key_cols, *_COHORT_COLUMNS, "scenario", "scenario_score", "confidence")
    )
    ranked_df = add_group_row_number(
        scored_df,
        as_of.key("scenario", *_COHORT_COLUMNS),
        _ranking_order("scenario_score"),
        "scenario_rank",
    )
    team_window = Window.partitionBy(*key_cols)
    return ranked_df.select(
        *key_cols,
        "scenario",
        "scenario_score",
        "scenario_rank",
        assign_selection_status("scenario_rank", seats).alias("scenario_status"),
        (
            F.max("scenario_rank").over(team_window)
            - F.min("scenario_rank").over(team_window)
        ).alias("rank_range"),
        share_where(F.col("scenario_rank") == 1)
        .over(team_window)
        .alias("primary_share"),
    ).selectExpr(
        "*",
        f"50 * primary_share + 50 * (1 - rank_range / {len(SCENARIOS) - 1}) AS stability",
    )


def explanations(
    recommended: DataFrame, placed: DataFrame, scenarios: DataFrame, as_of: AsOf
) -> DataFrame:
    """Explain each recommendation for selection committee review, as structured columns and a text summary."""
    key_cols = as_of.key("team_id")
    stability_df = scenarios.groupBy(*key_cols).agg(
        F.max("stability").alias("stability")
    )
    components_asc = sort_names_by_score(TEAM_COMPONENTS)
    enriched_df = left_join_all(
        recommended, key_cols, placed.select(*key_cols, *TEAM_COMPONENTS), stability_df
    ).withColumns(
        {
            "strongest": F.array_join(F.slice(F.reverse(components_asc), 1, 3), ","),
            "weakest": F.array_join(F.slice(components_asc, 1, 2), ","),
            "confidence_band": assign_band(
                round_score("confidence"), EXPLANATION_BANDS, "LOW"
            ),
        }
    )
    explanation = F.format_string(
        "Ranked %d in %s %s as %s. Strongest: %s. Weakest: %s. Confidence is %s. %s. Stability is %.1f.",
        "team_rank",
        *_COHORT_COLUMNS,
        "status",
        "strongest",
        "weakest",
        "confidence_band",
        F.expr(
            "coalesce('The closest alternative is team ' || alternative_team_id, 'There is no alternative team')"
        ),
        "stability",
    )
    return enriched_df.select(
        *key_cols,
        "status",
        "alternative_team_id",
        "stability",
        "strongest",
        "weakest",
        "confidence_band",
        F.lit("PENDING_REVIEW").alias("review_status"),
        explanation.alias("explanation"),
    )


def _ranking_order(score_col: str) -> list[Column]:
    return [
        round_score(score_col).desc(),
        round_score("confidence").desc(),
        F.col("team_id"),
    ]

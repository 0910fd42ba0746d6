"""Analytics jobs on a release's stored layers: outcome models, constrained roster selection and monthly replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.gold import hindsight, roster
from rallylake.gold.method import ScoringConfig
from rallylake.gold.products import (
    ELIGIBILITY_PRODUCT,
    MODEL_METRICS,
    PRODUCTS,
    read_product,
)
from rallylake.modeling.backtest import BACKTEST_TABLE, publish_backtest
from rallylake.modeling.explanations import publish_explanations
from rallylake.modeling.features import build_features_and_baseline
from rallylake.modeling.learners import LOGISTIC, BOOSTED_TREES
from rallylake.modeling.training import train_and_publish
from rallylake.plans.gold import GOLD_JOB
from rallylake.plans.ledger import require_successful_run
from rallylake.plans.runs import Run
from rallylake.plans.silver import SILVER_JOB, silver_release
from rallylake.sources.lake import Lake
from rallylake.sources.scratch import materialize, scratch_scope

ROSTER_TABLE = "gold/roster"
MONTHLY_SCORECARDS_TABLE = "gold/monthly_scorecards"


def train_models(lake: Lake) -> DataFrame:
    """Train, explain and backtest the outcome models on the latest silver run. Returns metrics for all models."""
    upstream_run_id = require_successful_run(lake, SILVER_JOB).run_id
    with Run(lake, "models", upstream_run_id=upstream_run_id) as run, scratch_scope(
        lake.spark
    ):
        features_df, baseline_df = build_features_and_baseline(
            silver_release(lake, upstream_run_id)
        )
        features_df = materialize(features_df, "features")
        run_concurrently(
            lake.spark,
            lambda: train_and_publish(
                lake, [LOGISTIC, BOOSTED_TREES], features_df, baseline_df, run.lineage
            ),
            lambda: publish_backtest(lake, features_df, baseline_df, run.lineage),
        )
        publish_explanations(lake, features_df, baseline_df, run.lineage)
        run.details.update(
            models=[LOGISTIC.name, BOOSTED_TREES.name], backtest=BACKTEST_TABLE
        )
        return lake.read_log(MODEL_METRICS, run.lineage.run_id).drop("run_id")


def publish_roster(lake: Lake, teams_per_player: int = 1) -> DataFrame:
    """Select and publish a roster from the latest gold run's recommendations, subject to ``teams_per_player``."""
    upstream_run_id = require_successful_run(lake, GOLD_JOB).run_id
    with Run(lake, "roster", [ROSTER_TABLE], upstream_run_id) as run, scratch_scope(
        lake.spark
    ):
        run.details.update(teams_per_player=teams_per_player)
        teams_df = roster.with_players(
            read_product(lake, PRODUCTS["team_recommendations"], upstream_run_id),
            read_product(lake, ELIGIBILITY_PRODUCT, upstream_run_id),
        )
        roster_df = roster.select_roster(teams_df, teams_per_player=teams_per_player)
        return run.publish(
            ROSTER_TABLE,
            roster_df,
            ["country", "category", "seat"],
            "Seats within the player limit",
        )


def publish_monthly_scorecards(
    lake: Lake, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Recompute scorecards from the latest silver run as of each month end. Returns status change counts per month."""
    upstream_run_id = require_successful_run(lake, SILVER_JOB).run_id
    with Run(
        lake, "replay", [MONTHLY_SCORECARDS_TABLE], upstream_run_id
    ) as run, scratch_scope(lake.spark):
        silver = silver_release(lake, upstream_run_id)
        scorecards_df = hindsight.replay_scorecards(
            silver, hindsight.month_ends(silver), config
        )
        key_cols = ["as_of_date", "entity_type", "entity_id"]
        monthly_groups = run.publish(
            MONTHLY_SCORECARDS_TABLE,
            scorecards_df,
            key_cols,
            "Scores and seats at each month's end",
        ).groupBy(*key_cols[:2])
        return monthly_groups.agg(
            F.count("*").alias("scored"), F.count_if("status_changed").alias("changes")
        )

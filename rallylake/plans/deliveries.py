"""Incrementally update the stored facts, ratings and snapshots from one delivery, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.certification import turnover
from rallylake.concurrency import run_concurrently
from rallylake.functions.calendar import day_literal
from rallylake.gold import facts, ratings
from rallylake.gold.analytics import Analytics
from rallylake.gold.deliveries import get_side_store, split_latest_delivery
from rallylake.gold.rerating import RatingStore
from rallylake.plans.ledger import get_latest_successful_run
from rallylake.plans.runs import Run
from rallylake.sources.lake import Lake
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import materialize, scratch_scope, create_literal_df

DELIVERY_JOB = "delivery"


def apply_delivery(lake: Lake, release: CleanRelease) -> DataFrame:
    """Apply the matches from the release's latest batch month, or all matches on the initial load.

    An invalid match in the delivery retracts its previously stored version. Returns one row with the counts of
    restated fact months, rated matches and snapshots written.
    """
    previous_run = get_latest_successful_run(lake, DELIVERY_JOB)
    with Run(
        lake, DELIVERY_JOB, upstream_run_id=previous_run and previous_run.run_id
    ) as run, scratch_scope(lake.spark):
        matches_df = Analytics(
            release, wanted=[Analytics.judged_matches]
        ).judged_matches()
        slots_df, lineage = turnover.delivered_slots(release), run.lineage.properties()
        if previous_run:
            _, matches_df = split_latest_delivery(matches_df, release)
            slots_df = slots_df.filter(
                F.col("batch_month") == day_literal(release.release_date())
            )
        matches_df = materialize(matches_df, "judged")
        played_df = facts.played_matches(matches_df)
        retracted_df = matches_df.filter("status <> 'PLAYED'")
        sequenced_df = ratings.add_batch_sequence(
            ratings.foursomes(played_df), release.table("batches")
        )

        restated_months, rating_event_count, snapshots = run_concurrently(
            lake.spark,
            lambda: get_side_store(lake).restate(
                facts.match_sides(played_df), retracted_df, **lineage
            ),
            lambda: RatingStore(lake)
            .apply(sequenced_df, retracted_df, **lineage)
            .count(),
            lambda: turnover.get_snapshot_store(lake).restate(
                turnover.build_monthly_snapshots(slots_df), **lineage
            ),
        )
        run.details.update(
            restated_months=len(restated_months),
            rated_matches=rating_event_count // 4,
            snapshots=len(snapshots),
        )
        return create_literal_df(
            lake.spark,
            [run.details.values()],
            ", ".join(f"{name} bigint" for name in run.details),
        )

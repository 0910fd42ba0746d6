"""Incremental rating updates for new, late-arriving or corrected matches.

A changed match makes its players' ratings *stale*. Every later match involving a stale player is *affected*, and makes
its other three players stale in turn. This invalidation is propagated in a single chronological pass, using the same
groups and steps as a replay, so the number of jobs does not grow with the length of the dependency chains. Only the
affected matches are then re-rated, with each player resuming from their state after their last unaffected match. The
result is identical to a full replay.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.errors import UpstreamError
from rallylake.functions.calendar import day_literal
from rallylake.gold import replay
from rallylake.gold.method import EloConfig
from rallylake.gold.ratings import rating_events
from rallylake.operators.joins import left_join_all
from rallylake.sources.lake import Lake
from rallylake.sources.monthly import MonthlyTable
from rallylake.sources.scratch import materialize

# A match's origin in the invalidation pass. SUPERSEDED marks the stored version of a corrected or withdrawn match.
DELIVERED = "DELIVERED"
STORED = "STORED"
SUPERSEDED = "SUPERSEDED"

_MONTH_COLUMN = "match_month"
_EVENT_KEY = ["match_id", "player_id"]


class RatingStore:
    """Month-partitioned tables of rating ``events`` and of the rated ``matches`` that incremental runs resume from."""

    def __init__(self, lake: Lake, rules: EloConfig = EloConfig()):
        self.lake, self.rules = lake, rules
        self.matches = MonthlyTable(
            lake,
            "gold/monthly_rated_matches",
            ["match_id"],
            "match_date",
            _MONTH_COLUMN,
            "Standings",
        )
        self.events = MonthlyTable(
            lake,
            "gold/monthly_rating_events",
            _EVENT_KEY,
            "match_date",
            _MONTH_COLUMN,
            "Rating moves",
        )
        self._method = str(
            {
                name: value
                for name, value in asdict(rules).items()
                if name != "matches_per_task"
            }
        )

    def apply(
        self, incoming: DataFrame, withdrawn: DataFrame | None = None, **properties
    ) -> DataFrame:
        """Upsert the ``incoming`` matches, delete the ``withdrawn`` ones, and update the affected ratings.

        ``incoming`` has the input schema of :func:`~rallylake.gold.replay.replay_matches`. Returns one row per affected
        match and player, with the ``old_post_rating`` and the newly stored ratings. Matches identical to their stored
        version are ignored, so the operation is idempotent and safe to retry after a failure.
        """
        incoming = incoming.select(*replay.MATCH_COLUMNS)
        current_version = self.lake.version(self.matches.table)
        if current_version is None:
            rated = replay.replay_matches(incoming, self.rules)
            self._publish(rating_events(rated), rated, None, properties)
            return self._changes(
                rated.withColumn("origin", F.lit(DELIVERED)),
                self.events.read().limit(0),
                None,
            )
        if current_version.properties["rating_rules"] != self._method:
            raise UpstreamError(
                f"The stored ratings follow other rules: {current_version.properties['rating_rules']}"
            )

        stored = self.matches.read().drop(_MONTH_COLUMN)
        old_events = self.events.read()
        upserts = materialize(_filter_new_or_changed(incoming, stored), "new-matches")
        changed_ids = upserts.select("match_id").union(
            (upserts if withdrawn is None else withdrawn).select("match_id")
        )
        changed_dates = upserts.select("match_date").union(
            stored.join(changed_ids, "match_id", "left_semi").select("match_date")
        )
        start_date = changed_dates.agg(F.min("match_date")).first()[0]
        if start_date is None:
            return self._changes(
                upserts.withColumn("origin", F.lit(DELIVERED)), old_events, None
            )

        recent_matches = self.matches.read(since=start_date).drop(_MONTH_COLUMN)
        flagged = left_join_all(
            recent_matches,
            "match_id",
            changed_ids.distinct().withColumn("origin", F.lit(SUPERSEDED)),
        )
        candidates = flagged.select(
            *upserts.columns, F.coalesce("origin", F.lit(STORED)).alias("origin")
        )
        affected, steps = find_affected_matches(
            candidates.union(upserts.withColumn("origin", F.lit(DELIVERED))), self.rules
        )
        initial_states = replay.final_standings(
            stored.join(affected, "match_id", "left_anti")
        )
        rerated, prior_match_count = run_concurrently(
            self.lake.spark,
            lambda: replay.replay_planned_matches(
                affected.filter(f"origin <> '{SUPERSEDED}'"),
                steps,
                self.rules,
                initial_states,
            ),
            self.matches.read(until=start_date)
            .filter(F.col("match_date") < day_literal(start_date))
            .count,
        )
        # Unaffected later matches keep their ratings, but their event numbers must be recomputed.
        events = rating_events(
            recent_matches.join(affected, "match_id", "left_anti").unionByName(rerated)
        )
        events = events.withColumn(
            "event_number", F.col("event_number") + prior_match_count
        )
        self._publish(events, rerated, withdrawn, properties)
        return self._changes(affected, old_events, start_date)

    def _publish(
        self,
        events: DataFrame,
        rated: DataFrame,
        withdrawn: DataFrame | None,
        properties: dict,
    ) -> None:
        """Write events before matches, so a retry after a failure between the two still detects the matches as new."""
        self.events.restate(events, withdrawn, **properties)
        self.matches.restate(rated, withdrawn, rating_rules=self._method, **properties)

    def _changes(
        self, affected: DataFrame, old_events: DataFrame, since: date | None
    ) -> DataFrame:
        rated = affected.filter(f"origin <> '{SUPERSEDED}'")
        matches = rated.selectExpr("match_id", f"origin = '{DELIVERED}' AS delivered")
        old_ratings = old_events.selectExpr(
            *_EVENT_KEY, "post_rating AS old_post_rating"
        )
        return left_join_all(
            self.events.read(since).join(matches, "match_id"), _EVENT_KEY, old_ratings
        ).select(
            *_EVENT_KEY,
            "match_date",
            "delivered",
            "old_post_rating",
            "pre_rating",
            "post_rating",
        )


def find_affected_matches(
    candidates: DataFrame, rules: EloConfig
) -> tuple[DataFrame, list[int]]:
    """Return matches whose ``origin`` is not STORED and all downstream matches, keeping their steps and groups."""
    grouped, steps = replay.plan_steps(candidates, rules.matches_per_task)
    invalidation_pass = replay.StatefulPass(
        columns=[*replay.MATCH_COLUMNS, "origin", "step"],
        task=_make_invalidation_task(),
        result_schema=f"group long, {replay.MATCH_SCHEMA}, origin string, step long",
        states_after=lambda affected: affected.selectExpr(
            "explode(players) AS player_id"
        ).distinct(),
        state_schema="player_id long",
    )
    return replay.run_steps(grouped, steps, invalidation_pass), steps


def _filter_new_or_changed(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    existing = stored.select("match_id", F.struct(*incoming.columns).alias("as_stored"))
    is_changed = ~F.struct(*incoming.columns).eqNullSafe(F.col("as_stored"))
    return (
        left_join_all(incoming, "match_id", existing)
        .filter(is_changed)
        .select(*incoming.columns)
    )


def _make_invalidation_task():
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package installed."""
    stored_origin = STORED

    def propagate_invalidation(batches):
        stale_players, last_group = set(), None
        for batch in batches:
            lineups = iter(
                batch["players"].flatten().to_numpy().reshape(-1, 4).tolist()
            )
            groups = batch["group"].to_numpy().tolist()
            state_ids = batch["player_id"].fill_null(0).to_numpy().tolist()
            affected_mask = []
            for group, state_id, origin in zip(
                groups, state_ids, batch["origin"].to_numpy(zero_copy_only=False)
            ):
                if group != last_group:
                    stale_players, last_group = set(), group
                players = [state_id] if origin is None else next(lineups)
                is_stale = origin != stored_origin or not stale_players.isdisjoint(
                    players
                )
                if is_stale:
                    stale_players.update(players)
                affected_mask.append(is_stale and origin is not None)
            yield batch.filter(affected_mask).drop_columns("player_id")

    return propagate_invalidation

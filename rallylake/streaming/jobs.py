"""The four streaming jobs. Each job function starts its queries and returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallylake.operators.dedupe import select_best_rows
from rallylake.operators.joins import join_dimension
from rallylake.operators.rules import (
    MISSING_KEY,
    MISSING_VALUE,
    ORPHAN,
    OUT_OF_RANGE,
    Rule,
    is_accepted,
    verdict,
)
from rallylake.silver.entities import WINNER_SCORE_RULE
from rallylake.sources.catalog import GAMES, MATCHES
from rallylake.sources.lake import Lake
from rallylake.sources.layout import Layout
from rallylake.sources.lineage import Lineage, with_file_lineage
from rallylake.sources.scratch import materialize, scratch_scope
from rallylake.streaming.feeds import Feed
from rallylake.streaming.increments import IncrementalTable

_WEEK_KEYS = ["region_id", "week_start"]
_VALID_GAME_VALUES = {
    "game_number": ">= 1",
    "team_one_score": ">= 0",
    "team_two_score": ">= 0",
    "winning_team_number": "IN (1, 2)",
}
ARRIVING_GAME_RULES = (
    Rule(MISSING_KEY, "id", "id IS NULL"),
    Rule(ORPHAN, "match_id", "match_known IS NULL"),
    *(Rule(MISSING_VALUE, name, f"{name} IS NULL") for name in _VALID_GAME_VALUES),
    *(
        Rule(OUT_OF_RANGE, name, f"NOT ({name} {condition})")
        for name, condition in _VALID_GAME_VALUES.items()
    ),
    WINNER_SCORE_RULE,
)


def _merge_match_versions(versions: DataFrame) -> DataFrame:
    return select_best_rows(versions, "id", MATCHES.columns[1:], summed=["times_seen"])


def _deduplicate_weekly_matches(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_WEEK_KEYS, "id").agg(F.bool_or("late").alias("late"))


def _latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per region and week. Counts never decrease, so the maximum is the latest."""
    return counts.groupBy(*_WEEK_KEYS).agg(
        *(F.max(name).alias(name) for name in ("match_count", "late_matches"))
    )


ACCEPTED_GAMES = IncrementalTable("streams/games")
REJECTED_GAMES = IncrementalTable("streams/games_quarantine")
BEST_MATCH_VERSIONS = IncrementalTable("streams/matches", _merge_match_versions)
REJECTED_MATCHES = IncrementalTable("streams/matches_quarantine")
WEEKLY_MATCHES = IncrementalTable(
    "streams/weekly_matches", _deduplicate_weekly_matches, clustered_by="week_start"
)
WEEKLY_ACTIVITY = IncrementalTable("streams/weekly_activity", _latest_counts)


def bronze_table_name(layout: Layout) -> str:
    return f"streams/bronze_{layout.name}"


def ingest_arrivals(feed: Feed, layout: Layout) -> list[StreamingQuery]:
    """Append raw source rows with lineage to the bronze table (see :func:`bronze_table_name`), exactly once."""
    bronze_df = with_file_lineage(
        feed.read(layout), Lineage("stream_ingest", feed.lake.release)
    )
    return [feed.append_to(bronze_table_name(layout), bronze_df)]


def quarantine_games(feed: Feed, matches: DataFrame) -> list[StreamingQuery]:
    """Route each incoming game to :data:`ACCEPTED_GAMES` or, with its rejection reason, to :data:`REJECTED_GAMES`.

    A game must reference a match in the snapshot of ``matches`` taken at startup. Each micro-batch is validated once.
    """
    known_matches = materialize(
        matches.selectExpr("id AS match_id", "true AS match_known").distinct(),
        "known-matches",
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Semi-join first so that Spark can broadcast a small batch instead of shuffling all match ids.
        referenced_matches = known_matches.join(batch_df, "match_id", "left_semi")
        validated_df = join_dimension(
            batch_df, referenced_matches, "match_id"
        ).withColumn("verdict", verdict(ARRIVING_GAME_RULES))
        with scratch_scope(feed.lake.spark):
            validated_df = materialize(
                validated_df.select(*GAMES.columns, "verdict"), "judged-games"
            )
            ACCEPTED_GAMES.add(
                feed.lake, validated_df.filter(is_accepted()).drop("verdict"), batch_id
            )
            REJECTED_GAMES.add(feed.lake, validated_df.filter(~is_accepted()), batch_id)

    return [feed.apply_to(ACCEPTED_GAMES.name, feed.read(GAMES), validate_batch)]


def upsert_matches(feed: Feed) -> list[StreamingQuery]:
    """Upsert the best known version of each match into :data:`BEST_MATCH_VERSIONS`. Rows with no id are quarantined.

    Versions are compared as normalized strings, so the table stores those; :func:`read_current_matches` casts them.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = MATCHES.tidy(batch_df.filter("id IS NOT NULL")).selectExpr(
            "*", "1L AS times_seen"
        )
        missing_id_df = batch_df.filter("id IS NULL").withColumn(
            "verdict", F.lit(MISSING_KEY)
        )
        BEST_MATCH_VERSIONS.add(feed.lake, valid_df, batch_id)
        REJECTED_MATCHES.add(feed.lake, missing_id_df, batch_id)

    return [feed.apply_to(BEST_MATCH_VERSIONS.name, feed.read(MATCHES), upsert_batch)]


def read_current_matches(lake: Lake) -> DataFrame:
    """Return the best known version of each streamed match as typed values, with how often its id was received."""
    return MATCHES.read(BEST_MATCH_VERSIONS.read(lake), "times_seen")


def track_weekly_activity(feed: Feed, batches: DataFrame) -> list[StreamingQuery]:
    """Maintain exact total and late match counts per region and week in :data:`WEEKLY_ACTIVITY`.

    A match is late if it was delivered in a later month's batch. Late data is never dropped, so the ids seen per week
    are stored in a table instead of streaming state. Each micro-batch adds its ids and recounts only the affected weeks.
    """
    batch_months = materialize(
        batches.selectExpr("id AS batch_id", "trunc(batch_date, 'month') AS delivered"),
        "months",
    )
    valid_matches = MATCHES.read(MATCHES.tidy(feed.read(MATCHES))).dropna(
        subset=["id", "region_id", "match_date"]
    )
    match_events = join_dimension(valid_matches, batch_months, "batch_id").selectExpr(
        "region_id",
        "date_sub(match_date, weekday(match_date)) AS week_start",
        "id",
        "(delivered > match_date) IS TRUE AS late",
    )

    def update_weekly_counts(batch_df: DataFrame, batch_id: int) -> None:
        WEEKLY_MATCHES.add(feed.lake, batch_df, batch_id)
        week_starts = [
            day
            for (day,) in batch_df.select(F.unix_date("week_start"))
            .distinct()
            .collect()
        ]
        is_affected_week = F.col("week_start").isin(
            *(F.date_from_unix_date(F.lit(day)) for day in week_starts)
        )
        weekly_matches = feed.lake.read(WEEKLY_MATCHES.name).filter(is_affected_week)
        weekly_matches = join_dimension(
            weekly_matches,
            batch_df.select(*_WEEK_KEYS).distinct(),
            _WEEK_KEYS,
            "left_semi",
        )
        counts = (
            _deduplicate_weekly_matches(weekly_matches)
            .groupBy(*_WEEK_KEYS)
            .agg(
                F.count("*").alias("match_count"),
                F.count_if("late").alias("late_matches"),
            )
        )
        WEEKLY_ACTIVITY.add(feed.lake, counts, batch_id)

    return [feed.apply_to(WEEKLY_ACTIVITY.name, match_events, update_weekly_counts)]

"""Test streaming jobs across restarts that replay the last micro-batch."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rallylake.sources.catalog import ASSESSMENTS, GAMES, MATCHES
from rallylake.sources.scratch import create_literal_df
from rallylake.streaming import jobs
from rallylake.streaming.feeds import Feed, await_all
from rallylake.streaming.increments import COMPACTION_THRESHOLD, IncrementalTable
from tests.releases import make_arrow_table


@pytest.fixture
def feed(lake, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(lake, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(feed, tmp_path):
    """Write files to the inbox, run the stream, then restart it as if it had crashed before its last commit."""
    file_numbers = count()

    def run_with_replay(start_stream, layout, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(layout, rows),
                f"{feed.inbox}/part-{next(file_numbers)}.parquet",
            )
        await_all(start_stream())
        for commits_dir in tmp_path.glob("lake/spring/streams/*/progress/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        await_all(start_stream())

    return run_with_replay


def test_rows_are_ingested_exactly_once(feed, deliver):
    def start_stream():
        return jobs.ingest_arrivals(feed, ASSESSMENTS)

    deliver(start_stream, ASSESSMENTS, [(1, 5, 1, " not a date")] * 2, [(None, 6)])
    deliver(start_stream, ASSESSMENTS, [(1, 5, 1, " not a date")])

    bronze_df = feed.appended(jobs.bronze_table_name(ASSESSMENTS)).orderBy("_file_name")
    assert bronze_df.select("_file_name", "id", "assessment_date").collect() == [
        ("part-0.parquet", 1, " not a date"),
        ("part-0.parquet", 1, " not a date"),
        ("part-1.parquet", None, None),
        ("part-2.parquet", 1, " not a date"),
    ]


def test_each_game_is_either_accepted_or_quarantined(spark, feed, deliver):
    matches_df = create_literal_df(spark, [(7,), (7,), (None,)], "id bigint")
    invalid_games = {
        (None, 7, 1, 11, 3, 1): "MISSING_PRIMARY_KEY",
        (2, 8, 1, 11, 3, 1): "ORPHAN_FOREIGN_KEY",
        (3, None, 1, 11, 3, 1): "ORPHAN_FOREIGN_KEY",
        (4, 7, 0, None, 3, 1): "MISSING_REQUIRED_COLUMN",
        (5, 7, 1, 11, -3, 1): "VALUE_OUT_OF_RANGE",
        (6, 7, 1, 11, 11, 2): "GAME_SCORE_WINNER_MISMATCH",
    }

    deliver(
        lambda: jobs.quarantine_games(feed, matches_df),
        GAMES,
        [(1, 7, 1, 11, 3, 1)] * 2,
        list(invalid_games),
    )

    assert jobs.ACCEPTED_GAMES.read(feed.lake).select("id").collect() == [(1,), (1,)]
    rejected_rows = jobs.REJECTED_GAMES.read(feed.lake).orderBy("id").collect()
    assert [(row[:6], row.verdict) for row in rejected_rows] == list(
        invalid_games.items()
    )


def test_upsert_keeps_best_match_version_regardless_of_arrival_order(feed, deliver):
    def start_stream():
        return jobs.upsert_matches(feed)

    complete_row = (1, "2024-05-01", 3, "league")
    sparse_row = (1, None, 4, None, "indoor")
    deliver(
        start_stream,
        MATCHES,
        [sparse_row, (2, "someday", 3), (50, "2024-06-01"), (None, "2024-05-01")],
    )
    (first_folder,) = feed.lake.version(jobs.BEST_MATCH_VERSIONS.name).folders
    deliver(start_stream, MATCHES, [complete_row, (2, "2024-05-02")], [sparse_row])

    matches_df = jobs.read_current_matches(feed.lake).orderBy("id")
    assert matches_df.select(
        "id", "match_date", "match_type", "court_type", "times_seen"
    ).collect() == [
        (1, date(2024, 5, 1), "LEAGUE", None, 3),
        (2, None, None, None, 2),
        (50, date(2024, 6, 1), None, None, 1),
    ]
    assert jobs.REJECTED_MATCHES.read(feed.lake).count() == 1
    latest_version = feed.lake.version(jobs.BEST_MATCH_VERSIONS.name)
    assert (latest_version.folders[0], latest_version.properties["sizes"]) == (
        first_folder,
        [3, 2, 1],
    )


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, lake):
    table = IncrementalTable(
        "streams/counts", lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen"))
    )
    table.add(lake, spark.range(100).withColumn("seen", F.lit(1)), batch_id=0)
    (large_batch_folder,) = lake.version(table.name).folders
    for batch_id in range(1, COMPACTION_THRESHOLD + 1):
        table.add(lake, spark.range(0, 100, 50).withColumn("seen", F.lit(1)), batch_id)

    latest_version = lake.version(table.name)
    assert (latest_version.folders[0], latest_version.properties["sizes"]) == (
        large_batch_folder,
        [100, 2],
    )
    assert len(table.superseded(lake)) == COMPACTION_THRESHOLD
    assert dict(table.read(lake).collect()) == dict.fromkeys(
        range(100), 1
    ) | dict.fromkeys((0, 50), 1 + COMPACTION_THRESHOLD)


def test_weekly_activity_handles_late_and_duplicate_matches(spark, feed, deliver):
    batches_df = create_literal_df(
        spark,
        [(1, date(2024, 1, 20)), (9, date(2024, 9, 1))],
        "id bigint, batch_date date",
    )

    def start_stream():
        return jobs.track_weekly_activity(feed, batches_df)

    def make_match(match_id, match_date, batch_id, region_id=1):
        return {
            "id": match_id,
            "match_date": match_date,
            "region_id": region_id,
            "batch_id": batch_id,
        }

    deliver(
        start_stream,
        MATCHES,
        [
            make_match(None, "2024-01-01", 1),
            make_match(8, "soon", 1),
            make_match(9, "2024-01-01", 1, None),
        ],
    )
    assert jobs.WEEKLY_ACTIVITY.read(feed.lake).isEmpty()
    deliver(
        start_stream,
        MATCHES,
        [
            make_match(1, "2024-01-01", 1),
            make_match(2, "2024-01-07", None),
            make_match(3, "2024-09-02", 9),
        ],
    )
    deliver(
        start_stream,
        MATCHES,
        [
            make_match(1, "2024-01-03", 9),
            make_match(2, "2024-01-08", 9),
            make_match(4, "2024-01-02", 1),
        ],
    )

    assert jobs.WEEKLY_ACTIVITY.read(feed.lake).orderBy("week_start").collect() == [
        (1, date(2024, 1, 1), 3, 1),
        (1, date(2024, 1, 8), 1, 1),
        (1, date(2024, 9, 2), 1, 0),
    ]
    assert feed.lake.version(jobs.WEEKLY_ACTIVITY.name).properties["sizes"] == [2, 2]

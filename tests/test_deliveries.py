"""Compare incremental updates of ratings, facts and snapshots with a full rebuild."""

import random
from datetime import date, timedelta

import pytest

from rallylake import cli
from rallylake.errors import PublishError, UpstreamError
from rallylake.gold.deliveries import get_side_store
from rallylake.gold.method import EloConfig
from rallylake.gold.queries import rerate_late_delivery
from rallylake.gold.replay import MATCH_SCHEMA
from rallylake.gold.rerating import RatingStore
from rallylake.plans.deliveries import apply_delivery
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import create_literal_df
from tests.releases import generate_valid_release, write_release
from tests.support import assert_same_rows, collect_records, settings, run_reference_sql
from tests.test_replay import play_order, replay_sequentially

START = date(2024, 1, 1)


def generate_circuit_matches(num_matches: int = 300) -> list[tuple]:
    """Generate matches across three disjoint circuits of 30 players each."""
    rng = random.Random(7)
    return [
        (
            START + timedelta(rng.randrange(100)),
            0,
            rng.choice([None, 4]),
            match_id,
            rng.choice([1, 2]),
            players,
        )
        for match_id in range(num_matches)
        for players in [rng.sample(range(match_id % 3 * 30, match_id % 3 * 30 + 30), 4)]
    ]


def compute_expected_affected(
    ordered_matches: list[tuple[int, list]], changed_ids: set
) -> set:
    stale_players, affected_ids = set(), set()
    for match_id, players in ordered_matches:
        if match_id in changed_ids or stale_players & set(players):
            stale_players.update(players)
            affected_ids.add(match_id)
    return affected_ids


def assert_stored_events(store: RatingStore, matches: list[tuple]) -> None:
    events_df = store.events.read().drop("match_month")
    expected = replay_sequentially(matches, store.rules)
    assert_same_rows(
        collect_records(events_df),
        (dict(zip(events_df.columns, event)) for event in expected),
    )


@pytest.mark.parametrize(
    "rules",
    [EloConfig(), EloConfig(matches_per_task=25)],
    ids=["one step", "several steps"],
)
def test_rerates_only_affected_matches_and_equals_full_replay(spark, lake, rules):
    initial_matches = generate_circuit_matches()
    store = RatingStore(lake, rules)
    late_matches = [
        (date(2024, 2, 20), 1, 5, 900, 1, [0, 1, 2, 3]),
        (date(2024, 5, 10), 1, 5, 901, 2, [30, 31, 98, 99]),
    ]
    store.apply(create_literal_df(spark, initial_matches, MATCH_SCHEMA))
    january_files = store.events.read(until=date(2024, 1, 31)).inputFiles()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        changes = store.apply(
            create_literal_df(
                spark, [*late_matches, *initial_matches[:9]], MATCH_SCHEMA
            )
        ).collect()

    assert_stored_events(store, [*initial_matches, *late_matches])
    assert store.events.read(until=date(2024, 1, 31)).inputFiles() == january_files
    affected_ids = compute_expected_affected(
        [
            (row[3], row[5])
            for row in sorted([*initial_matches, *late_matches], key=play_order)
        ],
        {900, 901},
    )
    assert {row.match_id for row in changes} == affected_ids and 20 < len(
        affected_ids
    ) < 60
    old_ratings = {
        event[:2]: event[-1] for event in replay_sequentially(initial_matches, rules)
    }
    for row in changes:
        assert row.delivered == (row.match_id >= 900)
        assert row.old_post_rating == pytest.approx(
            old_ratings.get((row.match_id, row.player_id))
        )


def test_applies_updates_and_deletes_idempotently_and_rejects_invalid_input(
    spark, lake
):
    matches = generate_circuit_matches(90)
    store = RatingStore(lake)
    store.apply(create_literal_df(spark, matches, MATCH_SCHEMA))
    rescheduled_match = (START + timedelta(99), 0, None, 0, 1, [60, 61, 62, 63])
    corrections_df = create_literal_df(
        spark,
        [rescheduled_match, (*matches[1][:4], 3 - matches[1][4], matches[1][5])],
        MATCH_SCHEMA,
    )
    withdrawn_df = create_literal_df(spark, [(2,), (777,)], "match_id long")

    assert 2 not in {
        row.match_id for row in store.apply(corrections_df, withdrawn_df).collect()
    }
    corrected_matches = [*map(tuple, corrections_df.collect()), *matches[3:]]
    assert_stored_events(store, corrected_matches)

    version = lake.version(store.events.table)
    assert store.apply(corrections_df, withdrawn_df).collect() == []
    with pytest.raises(PublishError, match="repeated"):
        store.apply(
            create_literal_df(
                spark, [(START, 0, None, 500, 1, [1, 2, 3, 4])] * 2, MATCH_SCHEMA
            )
        )
    with pytest.raises(UpstreamError, match="other rules"):
        RatingStore(lake, EloConfig(k_factor=10.0)).apply(corrections_df)
    assert lake.version(store.events.table) == version


def test_applies_consecutive_monthly_deliveries_incrementally(
    spark, lake, tmp_path, capsys
):
    tables = generate_valid_release(seed=4, matches=200)
    # The last batch also contains two late-arriving matches.
    tables["match_records"] = [
        (*row[:-1], 14) if row[0] <= 2 else row for row in tables["match_records"]
    ]
    january_overrides = {"monthly_batches": tables["monthly_batches"][:-1]}
    january_overrides["match_records"] = [
        row for row in tables["match_records"] if row[-1] < 14
    ]
    release_dirs = write_release(
        tmp_path / "january", tables | january_overrides
    ), write_release(tmp_path / "february", tables)

    first_summary, second_summary = (
        apply_delivery(lake, CleanRelease.from_folder(spark, release_dir)).first()
        for release_dir in release_dirs
    )

    assert first_summary == (13, len(january_overrides["match_records"]), 13)
    assert (
        second_summary.restated_months <= 3
        and second_summary.rated_matches < 200
        and second_summary.snapshots == 1
    )
    for store, query_name in (
        (get_side_store(lake), "match_sides"),
        (RatingStore(lake).events, "rating_events"),
    ):
        assert_same_rows(
            collect_records(store.read()),
            run_reference_sql(release_dirs[1], query_name),
            ignore=["match_month"],
        )
    assert (
        cli.main(
            ["turnover", "--output", str(tmp_path / "lake"), "--release", lake.release]
        )
        == 0
    )
    assert "2025-02-01" in capsys.readouterr().out

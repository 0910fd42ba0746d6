"""Compare sketch estimates from stored snapshots with exact set counts and quantiles."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rallylake import cli
from rallylake.certification import sketches, snapshots, turnover
from rallylake.certification.queries import release_turnover, snapshot_player_turnover
from rallylake.certification.rules import Baselines, evaluate_regression_rules
from rallylake.certification.thresholds import Thresholds
from rallylake.sources.catalog import SLOTS, SOURCES
from rallylake.sources.release import RawRelease
from tests.releases import generate_valid_release, write_release
from tests.support import collect_records, run_reference_sql


def assert_within_bounds(
    estimates: list[dict], slots: list[dict], set_error: float, rank_error: float
) -> None:
    players_by_month = defaultdict(list)
    ratings_by_month = defaultdict(list)
    for slot in slots:
        players_by_month[slot["batch_month"]].append(slot["player_id"])
        if slot["player_rating"] is not None:
            ratings_by_month[slot["batch_month"]].append(slot["player_rating"])

    def get_quantile_bounds(month, quantile: float) -> np.ndarray:
        values = np.sort(ratings_by_month[month])
        ranks = np.ceil(
            np.array([quantile - rank_error, quantile + rank_error]) * len(values)
        ).astype(int)
        return values[np.clip(ranks - 1, 0, len(values) - 1)]

    estimates = sorted(estimates, key=lambda row: row["batch_month"])
    assert [(row["prior_month"], row["batch_month"]) for row in estimates] == list(
        pairwise(sorted(players_by_month))
    )
    for row in estimates:
        month, prior_month = row["batch_month"], row["prior_month"]
        current_ids = set(players_by_month[month])
        prior_ids = set(players_by_month[prior_month])
        exact_counts = (
            len(current_ids - prior_ids),
            len(prior_ids - current_ids),
            len(current_ids & prior_ids),
        )
        assert row["slot_count"] == len(players_by_month[month])
        assert (row["gained"], row["lost"], row["retained"]) == pytest.approx(
            exact_counts, abs=set_error * sum(exact_counts)
        )
        for name, quantile in sketches.QUANTILES.items():
            if ratings_by_month[month] and ratings_by_month[prior_month]:
                min_shift, max_shift = (
                    get_quantile_bounds(month, quantile)
                    - get_quantile_bounds(prior_month, quantile)[::-1]
                )
                assert min_shift <= row[f"{name}_shift"] <= max_shift
            else:
                assert row[f"{name}_shift"] is None


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "blank_dir"])
def test_small_delivery_counts_are_exact_and_read_only_snapshots(
    spark, request, lake, folder
):
    source_dir = request.getfixturevalue(folder)
    estimates_df = snapshot_player_turnover(spark, source_dir, lake)
    assert all("delivery_snapshots" in file for file in estimates_df.inputFiles())
    assert_within_bounds(
        collect_records(estimates_df),
        run_reference_sql(source_dir, "delivered_slots"),
        set_error=0,
        rank_error=0.01,
    )


def test_large_deliveries_have_small_snapshots_and_bounded_errors(spark, lake):
    slots_df = spark.range(450_000, numPartitions=9).selectExpr(
        "add_months(DATE '2024-01-15', int(id % 3 * 2)) AS batch_month",
        "if(id % 10 = 0, -1, id DIV 3 + id % 3 * 40000) AS player_id",
        "if(id % 3 = 2, NULL, 1500 + pmod(hash(id), 1000) * (1 + id % 3) / 7) AS player_rating",
    )
    store = turnover.get_snapshot_store(lake)
    store.restate(
        turnover.build_monthly_snapshots(slots_df.filter("month(batch_month) < 5"))
    )
    store.restate(
        turnover.build_monthly_snapshots(slots_df.filter("month(batch_month) = 5"))
    )

    assert (
        store.read().selectExpr("max(length(ids) + length(ratings))").first()[0]
        < 200_000
    )
    estimates = collect_records(turnover.compare_snapshots(store.read()))
    assert_within_bounds(
        estimates, collect_records(slots_df), set_error=0.025, rank_error=0.01
    )


@pytest.fixture(scope="module")
def two_releases(spark, tmp_path_factory):
    """Compare two releases: the later re-keys 100 games, drops club memberships and widens the rating spread."""
    base_dir = tmp_path_factory.mktemp("releases")
    prior_tables = generate_valid_release(seed=4)
    current_tables = prior_tables | {
        "match_games": [
            (-game[0], *game[1:]) for game in prior_tables["match_games"][:100]
        ]
        + prior_tables["match_games"][100:],
        "match_team_players": [
            (*slot[:4], 2 * slot[4] - 1500)
            for slot in prior_tables["match_team_players"]
        ],
        "club_memberships": [],
        "regions": [
            *prior_tables["regions"],
            *prior_tables["regions"],
            (None, "Without an id"),
        ],
    }
    prior_release, current_release = (
        RawRelease.from_folder(spark, write_release(base_dir / name, tables))
        for name, tables in (
            ("earlier_release", prior_tables),
            ("later_release", current_tables),
        )
    )
    snapshot_paths = str(base_dir / "later"), str(base_dir / "earlier")
    snapshots.write_snapshot(prior_release, snapshot_paths[1])
    rule_results = evaluate_regression_rules(
        current_release,
        snapshot_paths[0],
        Baselines(prior=snapshot_paths[1]),
        Thresholds(),
    )
    return (
        snapshot_paths,
        {result.rule: result for result in rule_results},
        len(prior_tables["match_games"]),
    )


def test_replaced_keys_are_reported_as_lost(spark, two_releases):
    snapshot_paths, _, game_count = two_releases
    turnover_by_table = {
        row.source_table: row
        for row in release_turnover(spark, *snapshot_paths).collect()
    }
    assert len(turnover_by_table) == len(SOURCES)
    assert {
        name: row[1:4]
        for name, row in turnover_by_table.items()
        if row.gained or row.lost
    } == {
        "match_games": (100, 100, game_count - 100),
        "club_memberships": (0, 120, 0),
    }
    assert (
        turnover_by_table["match_games"].lost_rate,
        turnover_by_table["regions"].retained,
    ) == (100 / game_count, 12)
    assert [
        turnover_by_table["match_team_players"][column]
        for column in sketches.QUANTILE_SHIFT_COLUMNS
    ] == pytest.approx([-160, 0, 160], abs=20)
    assert {
        name: row.rating_status
        for name, row in turnover_by_table.items()
        if row.rating_status
    } == {
        "player_master": "PASS",
        "match_teams": "PASS",
        "match_team_players": "FAIL",
    }


def test_lost_keys_block_release_but_rating_drift_does_not(two_releases, tmp_path):
    snapshot_paths, rule_results, _ = two_releases
    key_result = rule_results["prior_release:lost_keys"]
    rating_result = rule_results["prior_release:ratings"]
    assert (key_result.status, key_result.blocking, key_result.samples) == (
        "FAIL",
        True,
        "club_memberships,match_games",
    )
    assert (rating_result.status, rating_result.blocking, rating_result.samples) == (
        "FAIL",
        False,
        "match_team_players",
    )
    assert (
        cli.main(
            [
                "compare-snapshots",
                "--output",
                str(tmp_path),
                "--snapshots",
                *snapshot_paths,
            ]
        )
        == cli.CHECK_FAILED
    )


def test_prior_snapshot_without_sketches_only_warns(spark, two_releases, tmp_path):
    (current_path, _), _, _ = two_releases
    prior_path = tmp_path / "figures.json"
    prior_path.write_text('{"source_table": "teams", "schema_hash": "any"}')
    turnover_df = release_turnover(spark, current_path, str(prior_path)).select(
        "lost", "key_status", "rating_status"
    )
    assert set(turnover_df.collect()) == {(None, "WARN", None), (None, "WARN", "WARN")}


def test_large_source_reports_key_loss_without_false_positives(spark, blank_dir):
    blank_release = RawRelease.from_folder(spark, blank_dir)

    def build_sketches(start: int, end: int):
        slots_df = spark.range(start, end, numPartitions=6)
        raw_release = RawRelease(
            spark,
            lambda name: slots_df if name == SLOTS.name else blank_release.stored(name),
        )
        return snapshots.build_source_sketches(raw_release)

    def compare_to_baseline(start: int, end: int):
        turnover_df = snapshots.measure_turnover(
            build_sketches(start, end), build_sketches(0, 1_000_000)
        )
        return (
            turnover_df.filter(f"source_table = '{SLOTS.name}'")
            .select("gained", "lost", "key_status")
            .first()
        )

    assert compare_to_baseline(0, 1_200_000) == (
        pytest.approx(200_000, rel=0.1),
        0,
        "PASS",
    )
    assert compare_to_baseline(30_000, 1_030_000) == (
        *[pytest.approx(30_000, rel=0.2)] * 2,
        "FAIL",
    )

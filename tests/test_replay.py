"""Test the distributed rating replay against a sequential reference implementation."""

import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from rallylake.gold.method import EloConfig
from rallylake.gold.ratings import rating_events
from rallylake.gold.replay import (
    MATCH_ORDER_COLUMNS,
    _make_replay_task,
    plan_steps,
    replay_matches,
)
from rallylake.sources.scratch import create_literal_df
from tests.support import assert_same_rows, collect_records, settings

SCHEMA = "match_date date, batch_sequence int, batch_id long, match_id long, winner int, players array<long>"
NARROW_RANGE_RULES = EloConfig(floor=1440.0, ceiling=1560.0)
SMALL_TASK_RULES = replace(NARROW_RANGE_RULES, matches_per_task=120)


@pytest.fixture(scope="module")
def matches():
    """Generate matches in four player pools. Player 0 connects the first three and plays a third of their matches."""
    rng = random.Random(5)
    rows = []
    for match_id in range(480):
        pool = rng.choice([0, 0, 1, 1, 2, 2, 3])
        players = rng.sample(range(10 * pool + 1, 10 * pool + 9), 4)
        if pool < 3 and rng.random() < 1 / 3:
            players[rng.randrange(4)] = 0
        match_date = date(2024, 1, 1) + timedelta(rng.choice([0, rng.randrange(20)]))
        rows.append(
            (
                match_date,
                rng.choice([-1, 0, 1]),
                rng.choice([None, 4, 5]),
                match_id,
                rng.choice([1, 2]),
                players,
            )
        )
    return rows


def play_order(match):
    match_date, batch_sequence, batch_id, match_id, *_ = match
    return match_date, batch_sequence, batch_id or 0, match_id


def replay_sequentially(matches, rules):
    ratings = defaultdict(lambda: rules.initial)
    match_counts = Counter()
    events = []
    for match_number, (match_date, _, _, match_id, winner, players) in enumerate(
        sorted(matches, key=play_order), start=1
    ):
        prior_counts = [match_counts[player] for player in players]
        k_factor = 8 * sum(
            1.5 if n < 10 else 1.25 if n < 25 else 1.0 if n < 75 else 0.8
            for n in prior_counts
        )
        sides = {1: players[:2], 2: players[2:]}
        side_ratings = {
            side: sum(ratings[player] for player in pair) / 2
            for side, pair in sides.items()
        }
        for side, pair in sides.items():
            expected_score = 1 / (
                1 + 10 ** ((side_ratings[3 - side] - side_ratings[side]) / 400)
            )
            delta = k_factor * ((side == winner) - expected_score)
            for player in pair:
                pre_rating = ratings[player]
                ratings[player] = min(
                    max(pre_rating + delta, rules.floor), rules.ceiling
                )
                match_counts[player] += 1
                rating_update = (
                    pre_rating,
                    expected_score,
                    k_factor,
                    delta,
                    ratings[player],
                )
                events.append(
                    (
                        match_id,
                        player,
                        match_date,
                        match_number,
                        side == winner,
                        *rating_update,
                    )
                )
    return events


@pytest.mark.parametrize(
    "rules",
    [EloConfig(), NARROW_RANGE_RULES, SMALL_TASK_RULES],
    ids=["default", "clamped", "stepped"],
)
def test_distributed_replay_equals_sequential_replay(spark, matches, rules):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        events_df = rating_events(
            replay_matches(create_literal_df(spark, matches, SCHEMA), rules)
        )
    assert_same_rows(
        collect_records(events_df),
        (
            dict(zip(events_df.columns, event))
            for event in replay_sequentially(matches, rules)
        ),
    )


def test_groups_are_bounded_independent_and_chronological(spark, matches):
    planned_df, steps = plan_steps(create_literal_df(spark, matches, SCHEMA), limit=30)
    rows = sorted(
        collect_records(planned_df),
        key=lambda row: play_order([row[name] for name in MATCH_ORDER_COLUMNS]),
    )

    assert (
        len(rows) == len(matches)
        and steps == sorted({row["step"] for row in rows})
        and len(steps) > 8
    )
    assert max(Counter((row["step"], row["group"]) for row in rows).values()) <= 30
    last_assignment = {}
    for row in rows:
        for player in row["players"]:
            step, group = last_assignment.get(player, (-1, None))
            assert step < row["step"] or (step, group) == (row["step"], row["group"])
            last_assignment[player] = row["step"], row["group"]


def test_event_numbering_does_not_materialize_unused_match_counts(spark, matches):
    events_df = rating_events(
        replay_matches(create_literal_df(spark, matches, SCHEMA), EloConfig())
    )
    assert "match_counts" not in spark.read.parquet(*events_df.inputFiles()).columns


def test_large_group_replay_uses_bounded_memory_per_player():
    batch_size, num_players = 2000, 400_000

    def generate_batches():
        constant_columns = dict.fromkeys(
            ("group", "winner", *MATCH_ORDER_COLUMNS), np.ones(batch_size, np.int64)
        )
        null_state_columns = dict.fromkeys(
            ("player_id", "rating", "match_count"), pa.nulls(batch_size, pa.int64())
        )
        for start_id in range(0, num_players, 4 * batch_size):
            lineups = pa.ListArray.from_arrays(
                np.arange(0, 4 * batch_size + 1, 4),
                np.arange(start_id, start_id + 4 * batch_size),
            )
            yield pa.RecordBatch.from_pydict(
                {**constant_columns, **null_state_columns, "players": lineups}
            )

    tracemalloc.start()
    try:
        assert (
            sum(map(len, _make_replay_task(EloConfig())(generate_batches())))
            == num_players // 4
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * num_players

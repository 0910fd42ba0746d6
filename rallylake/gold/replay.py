"""Exact, distributed replay of doubles Elo ratings.

Each match depends on the ratings produced by its four players' earlier matches, so matches can only be processed in
parallel if they share no player, directly or transitively. Matches are therefore partitioned into *groups*, the
connected components of the match graph. Each group is replayed by a single task, in parallel with other groups. Within
a task, updates are vectorized over *waves*: sets of matches, from any of the task's groups, that share no player.

Over a long history most players end up in one component. A group that is too large for one task is split into
consecutive time ranges, called *steps*. Play is local over a short range, so each step decomposes into many small
groups again. Steps run sequentially, and each player's state is passed to the next step in which they play. The result
is identical to a single sequential pass, regardless of how the work is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import RATING_SCALE
from rallylake.gold.method import EloConfig
from rallylake.operators.components import connected_components
from rallylake.operators.joins import join_dimension, union_all
from rallylake.operators.ordering import RowNumber, with_window_measures
from rallylake.sources.files import Folder
from rallylake.sources.scratch import (
    PARQUET_OPTIONS,
    materialize,
    new_scratch_location,
    create_literal_df,
)

MATCH_ORDER_COLUMNS = ["match_date", "batch_sequence", "batch_id", "match_id"]
MATCH_COLUMNS = [*MATCH_ORDER_COLUMNS, "winner", "players"]
MATCH_SCHEMA = "match_date date, batch_sequence int, batch_id long, match_id long, winner int, players array<long>"

# Maximum number of parts a group is split into per iteration. The step number range allows 20 levels of splitting.
_SPLITS_PER_STEP = 8
_STEP_RANGE = _SPLITS_PER_STEP**20
_PLAYER_STATE_SCHEMA = "player_id long, rating double, match_count long"
_RATED_SCHEMA = (
    f"{MATCH_SCHEMA}, expected double, k_factor double, "
    "pre_ratings array<double>, post_ratings array<double>, match_counts array<long>"
)


class StatefulPass(NamedTuple):
    """A chronological pass over matches that maintains per-player state.

    For each ``group``, ``task`` first receives one row per player with existing state, followed by the ``columns`` of
    the group's matches. ``states_after`` derives the players' final states from the task's output for a step.
    """

    columns: Sequence[str]
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    result_schema: str
    states_after: Callable[[DataFrame], DataFrame]
    state_schema: str


def replay_matches(matches: DataFrame, rules: EloConfig) -> DataFrame:
    """Rate matches that have the :data:`MATCH_ORDER_COLUMNS`, a ``winner`` and four distinct ``players``, side 1 first.

    Adds side 1's ``expected`` result, the ``k_factor``, and the per-player arrays ``pre_ratings``, ``post_ratings`` and
    ``match_counts``. The counts include the current match.
    """
    return replay_planned_matches(*plan_steps(matches, rules.matches_per_task), rules)


def replay_planned_matches(
    grouped: DataFrame,
    steps: Sequence[int],
    rules: EloConfig,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Rate matches already assigned to steps and groups. Players missing from ``initial_states`` start as new."""
    replay_pass = StatefulPass(
        MATCH_COLUMNS,
        _make_replay_task(rules),
        _RATED_SCHEMA,
        final_standings,
        _PLAYER_STATE_SCHEMA,
    )
    return run_steps(grouped, steps, replay_pass, initial_states)


def final_standings(rated: DataFrame) -> DataFrame:
    """Return each player's ``rating`` and ``match_count`` after their last match in ``rated``."""
    results = rated.selectExpr(
        "inline(arrays_zip(players, post_ratings, match_counts)) AS (player_id, after, played)"
    )
    return results.groupBy("player_id").agg(
        F.max_by("after", "played").alias("rating"),
        F.max("played").alias("match_count"),
    )


def run_steps(
    grouped: DataFrame,
    steps: Sequence[int],
    stateful_pass: StatefulPass,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Run a stateful pass one step at a time, starting from any ``initial_states``, and return the combined results.

    Each player's state is routed to the next step and group they play in, so a step never reads inactive players.
    """
    spark = grouped.sparkSession
    scratch_dir = Folder(spark, new_scratch_location(spark, "ratings"))
    routes = (
        materialize(
            _find_next_player_steps(grouped), "rating-routes", partition_by="step"
        )
        if len(steps) > 1
        else None
    )

    def read_or_empty(schema: str, *names: str) -> DataFrame:
        paths = [scratch_dir.child(name) for name in names if scratch_dir.exists(name)]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, [], schema)
        )

    def write_states(states: DataFrame, destinations: DataFrame) -> None:
        routed_states = states.join(destinations.drop("step"), "player_id").hint(
            "rebalance", "next_step"
        )
        routed_states.write.partitionBy("next_step").mode("append").parquet(
            scratch_dir.child("states")
        )

    if initial_states is not None:
        by_player = _explode_player_steps(grouped).groupBy("player_id")
        write_states(
            initial_states,
            by_player.agg(
                F.min("step").alias("next_step"),
                F.min_by("group", "step").alias("group"),
            ),
        )
    for step in steps:
        is_current_step = F.col("step") == step
        states = read_or_empty(
            f"group long, {stateful_pass.state_schema}", f"states/next_step={step}"
        )
        step_input = (
            grouped.filter(is_current_step)
            .select("group", *stateful_pass.columns)
            .unionByName(states, allowMissingColumns=True)
        )
        # State rows have a null match_date, so they sort before the matches in their group.
        sorted_input = step_input.repartition("group").sortWithinPartitions(
            "group", *MATCH_ORDER_COLUMNS
        )
        results = sorted_input.mapInArrow(
            stateful_pass.task, stateful_pass.result_schema
        )
        results.write.options(**PARQUET_OPTIONS).parquet(
            scratch_dir.child(f"step-{step}")
        )
        if step != steps[-1]:
            write_states(
                stateful_pass.states_after(
                    read_or_empty(stateful_pass.result_schema, f"step-{step}")
                ),
                routes.filter(is_current_step),
            )
    return read_or_empty(
        stateful_pass.result_schema, *(f"step-{step}" for step in steps)
    )


def find_connected_components(matches: DataFrame) -> DataFrame:
    """Return the connected component (``group``) of every ``player_id`` within each ``step``.

    Matches are range-partitioned by lineup, starting with the first player, which co-locates that player's regular
    partners and opponents in one task. The ranges can still split a very active player's matches, which limits skew.
    """
    lineups = matches.select(
        "step",
        *(F.col("players")[seat].alias(name) for seat, name in enumerate("abcd")),
    )
    partitioned = lineups.repartitionByRange(*lineups.columns)
    edges = partitioned.selectExpr("step AS scope", "a", "explode(array(b, c, d)) AS b")
    return connected_components(edges).toDF("step", "player_id", "group")


def plan_steps(matches: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """Assign each match a ``step`` and a ``group`` of at most ``limit`` matches. Also return the sorted steps."""
    grouped = _assign_groups(matches.withColumn("step", F.lit(0).cast("long")))
    finalized_dfs, step_width = [], _STEP_RANGE
    while True:
        grouped = materialize(grouped, "match-groups")
        group_sizes = grouped.groupBy("step", "group").agg(F.count("*").alias("size"))
        oversized = group_sizes.filter(F.col("size") > limit)
        if oversized.isEmpty():
            break
        oversized = materialize(oversized, "oversized-groups")
        finalized_dfs.append(
            join_dimension(grouped, oversized, ["step", "group"], "left_anti")
        )
        # Each step reserves the number range up to the next step, so splitting it preserves the overall step order.
        step_width //= _SPLITS_PER_STEP
        matches_to_split = join_dimension(
            grouped, oversized, ["step", "group"], "inner"
        )
        numbered = with_window_measures(
            matches_to_split, ["step", "group"], MATCH_ORDER_COLUMNS, place=RowNumber()
        )
        split_index = F.expr(
            f"(place - 1) * least({_SPLITS_PER_STEP}, ceil(size / {limit})) DIV size"
        )
        grouped = _assign_groups(
            numbered.withColumn("step", F.col("step") + split_index * step_width).drop(
                "group", "size", "place"
            )
        )

    if not finalized_dfs:
        return grouped, [0]
    planned = materialize(
        union_all([*finalized_dfs, grouped]), "rating-steps", partition_by="step"
    )
    return planned, sorted(
        row.step for row in planned.select("step").distinct().collect()
    )


def _assign_groups(matches: DataFrame) -> DataFrame:
    keyed = matches.withColumn("player_id", F.col("players")[0])
    return join_dimension(
        keyed, find_connected_components(matches), ["player_id", "step"], "inner"
    ).drop("player_id")


def _explode_player_steps(grouped: DataFrame) -> DataFrame:
    return grouped.select("step", "group", F.explode("players").alias("player_id"))


def _find_next_player_steps(grouped: DataFrame) -> DataFrame:
    """For each player and step, return the next step and group in which the player appears."""
    player_window = Window.partitionBy("player_id").orderBy("step")
    lead_columns = {
        "next_step": F.lead("step").over(player_window),
        "group": F.lead("group").over(player_window),
    }
    return (
        _explode_player_steps(grouped)
        .distinct()
        .withColumns(lead_columns)
        .filter("next_step IS NOT NULL")
    )


def _make_replay_task(rules: EloConfig):
    """Build the ``mapInArrow`` function as a closure over plain values, so executors don't need this package."""
    default_state = (float(rules.initial), 0)
    floor = rules.floor
    ceiling = rules.ceiling
    thresholds, multipliers = map(np.array, zip(*sorted(rules.experience)))
    k_contributions = rules.k_factor * multipliers / 4
    side_signs = np.array([1.0, 1.0, -1.0, -1.0])

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, 4, dtype=np.int32), matrix.ravel()
        )

    def count_prior_matches(lineups: np.ndarray) -> np.ndarray:
        """For each lineup position, count that player's earlier matches within ``lineups``."""
        sort_order = np.argsort(lineups, axis=None, kind="stable")
        sorted_players = lineups.ravel()[sort_order]
        prior_counts = np.empty(lineups.size, np.int64)
        prior_counts[sort_order] = np.arange(lineups.size) - np.searchsorted(
            sorted_players, sorted_players
        )
        return prior_counts.reshape(-1, 4)

    def split_into_waves(lineups: np.ndarray, num_players: int) -> list[np.ndarray]:
        """Group match indices into waves with no shared players, scheduling each match after its dependencies."""
        next_wave, wave_ids = [0] * num_players, []
        for a, b, c, d in lineups.tolist():
            wave_ids.append(
                wave := max(next_wave[a], next_wave[b], next_wave[c], next_wave[d])
            )
            next_wave[a] = next_wave[b] = next_wave[c] = next_wave[d] = wave + 1
        return np.split(
            np.argsort(wave_ids, kind="stable"), np.cumsum(np.bincount(wave_ids))[:-1]
        )

    def update_ratings(
        lineups: np.ndarray,
        side_one_won: np.ndarray,
        k_factors: np.ndarray,
        ratings: np.ndarray,
    ):
        """Update ``ratings`` in place by wave. Return side 1's win probabilities and the pre/post-match ratings."""
        win_probs = np.empty(len(lineups))
        pre_ratings = np.empty(lineups.shape)
        post_ratings = np.empty(lineups.shape)
        for wave in split_into_waves(lineups, len(ratings)):
            wave_lineups = lineups[wave]
            pre_ratings[wave] = wave_ratings = ratings[wave_lineups]
            a, b, c, d = wave_ratings.T
            win_probs[wave] = win_prob = 1 / (
                1 + 10 ** ((c + d - (a + b)) / (2 * RATING_SCALE))
            )
            unclamped = (
                wave_ratings
                + (k_factors[wave] * (side_one_won[wave] - win_prob))[:, None]
                * side_signs
            )
            ratings[wave_lineups] = post_ratings[wave] = np.minimum(
                np.maximum(unclamped, floor), ceiling
            )
        return win_probs, pre_ratings, post_ratings

    def add_new_players(
        known_ids: np.ndarray, states: np.ndarray, player_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert unseen players with the default state, keeping ``known_ids`` sorted and aligned with ``states``."""
        indices = np.searchsorted(known_ids, player_ids)
        is_new = indices == np.searchsorted(known_ids, player_ids, side="right")
        return np.insert(known_ids, indices[is_new], player_ids[is_new]), np.insert(
            states, indices[is_new], default_state, axis=0
        )

    def replay_partition(batches):
        known_ids = np.empty(0, np.int64)
        states = np.empty((0, 2))
        last_group = None
        for batch in batches:
            is_match = batch["players"].is_valid()
            groups = batch["group"].to_numpy()
            matches, state_rows = batch.filter(is_match), batch.filter(
                batch["players"].is_null()
            )
            state_ids, *state_values = (
                state_rows[name].to_numpy()
                for name in ("player_id", "rating", "match_count")
            )
            player_ids, lineups = np.unique(
                matches["players"].flatten().to_numpy(), return_inverse=True
            )
            ids_in_batch = np.union1d(player_ids, state_ids)
            known_ids, states = add_new_players(known_ids, states, ids_in_batch)
            states[np.searchsorted(known_ids, state_ids)] = np.column_stack(
                state_values
            )

            lineups = lineups.reshape(-1, 4)
            indices = np.searchsorted(known_ids, player_ids)
            ratings, match_counts = states[indices].T
            prior_counts = match_counts.astype(np.int64)[lineups] + count_prior_matches(
                lineups
            )
            k_factors = k_contributions[
                np.searchsorted(thresholds, prior_counts, side="right") - 1
            ].sum(axis=1)
            win_probs, pre_ratings, post_ratings = update_ratings(
                lineups, matches["winner"].to_numpy() == 1, k_factors, ratings
            )
            states[indices] = np.column_stack(
                [ratings, match_counts + np.bincount(lineups.ravel())]
            )

            # Only the last group can continue into the next batch, so state from earlier batches can be evicted.
            if groups[-1] != last_group:
                known_ids, states, last_group = (
                    ids_in_batch,
                    states[np.searchsorted(known_ids, ids_in_batch)],
                    groups[-1],
                )
            yield pa.RecordBatch.from_pydict(
                {
                    **{name: matches[name] for name in MATCH_COLUMNS},
                    "expected": win_probs,
                    "k_factor": k_factors,
                    "pre_ratings": to_list_array(pre_ratings),
                    "post_ratings": to_list_array(post_ratings),
                    "match_counts": to_list_array(prior_counts + 1),
                }
            )

    return replay_partition

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallylake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from rallylake.llm.vertical_scan import (
    MAX_SCORE,
    VerticalBlock,
    top_k_in_windows,
    with_raised_floors,
)
from rallylake.sources.scratch import create_literal_df


def make_embeddings_df(spark, rows):
    df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(3)
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("id", "vector", "anchor", "scope", "rank")),
    )


def window_array(windows):
    return F.array(
        *(
            F.expr(f"struct({floor}L AS floor, {ceiling}L AS ceiling)")
            for floor, ceiling in windows
        )
    )


def brute_force(rows, is_anchor, config: MiningConfig = MiningConfig()) -> list[tuple]:
    quantised_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(config.scale * x) < 2**63 for x in vector)
    ]
    triplets = []
    for anchor_id, query, anchor_label in (
        row for row in quantised_rows if is_anchor(row[0])
    ):
        scored = [
            (sum(x * y for x, y in zip(query, vector)), vec_id, label)
            for vec_id, vector, label in quantised_rows
        ]
        scored = sorted(
            (row for row in scored if abs(row[0]) < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][: config.positives]:
            low, high = (
                config.floor_percent * positive_score,
                config.ceiling_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][: config.negatives]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("largest", [2, 100, 3_000_000, 800_000_000])
def test_vertical_scan_matches_full_sort(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (600, 12)).astype(np.int32)
    vectors[0] = 0
    block = VerticalBlock(vectors, np.linalg.norm(vectors, axis=1).max())
    for query in vectors[:60]:
        scores, allowed_mask = vectors.astype(np.int64) @ query, rng.random(
            600
        ) < rng.choice([0.02, 0.9])
        windows = np.array(
            [(-MAX_SCORE, MAX_SCORE), (1, 0), *np.sort(rng.choice(scores, (3, 2)))]
        )
        for (floor, ceiling), (rows, actual_scores) in zip(
            windows, block.search(query, windows, 4, allowed_mask), strict=True
        ):
            candidates = np.flatnonzero(
                allowed_mask & (scores >= floor) & (scores <= ceiling)
            )
            assert rows.tolist() == sorted(candidates, key=lambda row: -scores[row])[:4]
            assert actual_scores.tolist() == scores[rows].tolist()


def test_skewed_query_reads_few_components():
    rng = np.random.default_rng(1)
    vectors = (rng.dirichlet(np.full(128, 0.03), 5000) * 1000).astype(np.int32)
    block = VerticalBlock(vectors, 1000)
    for query in vectors[:20]:
        block.search(query, np.array([(-MAX_SCORE, MAX_SCORE)]), 5, np.ones(5000, bool))
    assert block.components_read < 0.3 * 5000 * np.count_nonzero(vectors[:20])


@pytest.mark.parametrize("largest", [1, 50], ids=["mostly ties", "few ties"])
def test_top_k_across_multiple_block_batches_matches_full_sort(spark, largest):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(3)] for _ in range(760)]
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0), vec_id % 3)
        for vec_id, vector in enumerate(vectors)
    ]
    windows = [(-MAX_SCORE, MAX_SCORE), (-largest, largest), (7, 7), (1, 0)]
    vectors_df = create_literal_df(
        spark, rows, "id long, vector array<long>, scope int, tag int"
    )
    queries_df = vectors_df.filter("id < 8").withColumn(
        "windows", window_array(windows)
    )

    expected = []
    for query_id, query, scope, tag in rows[:8]:
        candidates = sorted(
            (-np.dot(query, row[1]), row[0])
            for row in rows
            if row[2] == scope and row[3] != tag
        )
        for window_index, (floor, ceiling) in enumerate(windows):
            top_k = [
                (candidate_id, -negated_score)
                for negated_score, candidate_id in candidates
                if floor <= -negated_score <= ceiling
            ][:3]
            expected += [
                (query_id, window_index, *hit, rank)
                for rank, hit in enumerate(top_k, 1)
            ]
    assert sorted(
        map(
            tuple,
            top_k_in_windows(vectors_df, queries_df, 3, block_components=40).collect(),
        )
    ) == sorted(expected)


def test_raises_floor_only_for_windows_with_k_results(spark):
    queries_df = spark.range(2).withColumn("windows", window_array([(0, 90), (10, 50)]))
    top_k_df = create_literal_df(
        spark,
        [(0, 0, 80, 1), (0, 0, 70, 2), (0, 1, 40, 1)],
        "query_id long, window int, score long, rank int",
    )
    assert dict(with_raised_floors(queries_df, top_k_df, 2).collect()) == {
        0: [(70, 90), (10, 50)],
        1: [(0, 90), (10, 50)],
    }


@pytest.mark.parametrize("block_components", [1 << 22, 300])
def test_triplets_match_brute_force_with_ties_edge_cases_and_label_skew(
    spark, block_components
):
    rng = random.Random(6)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) / 4 for _ in range(6)],
            rng.choice([0, 0, 0, 1, 2]),
        )
        for vec_id in range(-20, 400)
    ]
    rows += [
        (400 + n, [rng.gauss(0, 0.4) for _ in range(rng.choice([3, 6, 8]))], n % 4)
        for n in range(100)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 6,
        [None, 1.0],
        [math.nan] * 6,
        [math.inf, 0.0],
        [1e38] * 6,
    ]
    rows += [(1000 + 5 * n, vector, 0) for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (2000, [1.0] * 6, None),
        (2005, [1.0] * 6, 9),
        (None, [1.0] * 6, 0),
        (2010, [1.0], 8),
        (2015, [-1.0], 8),
    ]

    embeddings_df = make_embeddings_df(spark, [*rows, *rows[:30]])
    triplets_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 5 == 0, block_components=block_components
    )
    assert sorted(map(tuple, triplets_df.collect())) == brute_force(
        rows, lambda vec_id: vec_id % 5 == 0
    )


@pytest.mark.parametrize(
    "rules", [MiningConfig(), MiningConfig(floor_percent=0, ceiling_percent=400)]
)
def test_large_magnitude_vectors_are_scored_exactly(spark, rules):
    rng = random.Random(7)
    magnitudes = rng.choices([1, 1, 3e6, 1e13, 2e16], k=300)
    rows = [
        (vec_id, [rng.gauss(0, magnitude) for _ in range(4)], vec_id % 3)
        for vec_id, magnitude in enumerate(magnitudes)
    ]
    triplets = sorted(
        map(
            tuple,
            mine_hard_negatives(
                make_embeddings_df(spark, rows), F.col("vec_id") % 5 == 0, rules
            ).collect(),
        )
    )
    assert triplets == brute_force(rows, lambda vec_id: vec_id % 5 == 0, rules)
    assert any(float(score) != score for *_, score in triplets)


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 200, 2: 191, 3: 190, 4: 100, 5: 99}
    rows = [
        (0, [1.0], 0),
        *(
            (vec_id, [float(score)], int(vec_id > 1))
            for vec_id, score in scores.items()
        ),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert sorted(map(tuple, triplets_df.collect())) == [
        (0, 1, 1, 3, 200, 190),
        (0, 1, 2, 4, 200, 100),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, []), F.lit(True)).collect() == []
    )


def test_rejects_config_with_floor_above_ceiling():
    with pytest.raises(ValueError):
        MiningConfig(floor_percent=96)

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from rallylake.llm.embedding_dedup import (
    build_bounded_blocks,
    find_near_duplicate_vectors,
    find_candidate_tiles,
    compute_principal_axes,
    find_candidate_rows,
)
from rallylake.llm.queries import near_duplicate_embeddings
from rallylake.llm.workspace import workspace
from rallylake.sources.scratch import create_literal_df
from tests.llm.corpora import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def brute_force(rows, threshold: float) -> list:
    valid_vectors = {}
    for vec_id, vector, label in rows:
        values = np.array(vector or [0], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            valid_vectors[vec_id] = (
                (label, len(values)),
                values / np.linalg.norm(values),
            )
    edges = [
        (left_id, right_id)
        for (left_id, (left_group, a)), (right_id, (right_group, b)) in combinations(
            valid_vectors.items(), 2
        )
        if left_group == right_group and a @ b >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in component_ids.items()
    )


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(7)
    scattered_vectors = rng.normal(size=(500, 12)) * np.geomspace(3, 0.3, 12)
    clustered_vectors = rng.normal(size=12) + rng.normal(size=(300, 12)) * 0.25
    labelled = [
        (vector.tolist(), int(rng.random() < 0.1))
        for vector in np.concatenate([scattered_vectors, clustered_vectors])
    ]
    base_vector = labelled[0][0]
    labelled += [
        (base_vector, 0),
        (base_vector, 0),
        (base_vector, 1),
        (base_vector, None),
        (base_vector, None),
        ([1e-30 * x for x in base_vector], 0),
    ]
    labelled += [
        ([invalid_value, *base_vector[1:]], 0)
        for invalid_value in (None, float("nan"), float("inf"))
    ]
    labelled += [
        (None, 0),
        ([], 0),
        ([0.0] * 12, 0),
        ([0.0] * 12, 0),
        ([1.0, 2.0], 0),
        ([1.0, 2.1], 0),
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)) - 100, labelled)
    ]
    df = create_literal_df(
        spark,
        [(*row, "extra") for row in [*rows, rows[0], (None, base_vector, 0)]],
        SCHEMA,
    )

    for block_rows in (40, 600):
        result_df = find_near_duplicate_vectors(
            df, 0.93, "label", block_rows=block_rows
        )
        assert sorted(map(tuple, result_df.collect())) == brute_force(rows, 0.93)


def test_prunes_rows_that_cannot_reach_threshold():
    left, right = np.eye(8)[:4], np.eye(8)[3:]
    assert [indexes.tolist() for indexes in find_candidate_rows(left, right, 0.9)] == [
        [3],
        [0],
    ]
    assert [len(indexes) for indexes in find_candidate_rows(left[:2], right, 0.9)] == [
        0,
        0,
    ]


def test_bounding_boxes_prune_most_tiles_when_few_axes_dominate_variance(spark):
    vectors = np.random.default_rng(8).normal(size=(8000, 16)) * [
        *[1] * 4,
        *[0.05] * 12,
    ]
    vectors_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<float>"
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS group", "16 AS width")
    with workspace(spark) as work:
        blocks = build_bounded_blocks(
            work,
            vectors_df,
            spark.sparkContext.broadcast(compute_principal_axes(vectors_df)),
            block_rows=40,
        )
        tile_count = find_candidate_tiles(blocks, 0.93).count()
    single_axis_blocks = np.sort(
        vectors[:, 0] / np.linalg.norm(vectors, axis=1)
    ).reshape(200, 40)
    single_axis_tile_count = np.triu(
        single_axis_blocks[:, 0] - single_axis_blocks[:, -1:] <= np.sqrt(2 - 2 * 0.93)
    ).sum()
    assert tile_count < single_axis_tile_count < 200 * 201 / 4


def test_query_matches_brute_force_with_near_duplicates(spark, small_dir, tmp_path):
    source_df = spark.read.parquet(f"{small_dir}/embeddings.parquet").filter(
        "vec_id < 150"
    )
    perturbed_df = source_df.selectExpr(
        "-1 - vec_id", "transform(embedding, x -> float(x + vec_id / 2000))", "label"
    )
    source_df.union(perturbed_df).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = sorted(
        map(tuple, near_duplicate_embeddings(spark, str(tmp_path)).collect())
    )
    assert (
        result == brute_force(source_df.union(perturbed_df).collect(), 0.93)
        and 150 < sum(row[3] for row in result) < 300
    )

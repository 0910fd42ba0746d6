"""Tests for per-task memory usage during edge contraction."""

import tracemalloc

import numpy as np
import pandas as pd

from rallylake.operators.components import (
    EDGES_PER_TASK,
    NODES_PER_TASK,
    _make_contraction_task,
    connected_components,
)
from tests.support import settings


def test_task_memory_depends_on_node_count_not_edge_count():
    def generate_batches():
        rng = np.random.default_rng(3)
        for _ in range(EDGES_PER_TASK // 10_000):
            scope, component, a, b = (
                rng.integers(limit, size=10_000) for limit in (2, 100, 200, 200)
            )
            yield pd.DataFrame(
                {"scope": scope, "a": component * 200 + a, "b": component * 200 + b}
            )

    tracemalloc.start()
    try:
        (roots,) = _make_contraction_task(0, EDGES_PER_TASK)(generate_batches())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(roots) == 40_000 and (roots["node"] // 200 == roots["root"] // 200).all()
    assert len(roots.drop_duplicates(["scope", "root"])) == 200
    assert peak_bytes < EDGES_PER_TASK * 3 * 8


def test_task_memory_is_bounded_by_node_limit():
    def measure_peak_memory(n_edges: int) -> int:
        source_nodes = (
            np.arange(offset, offset + 10_000) * 2
            for offset in range(0, n_edges, 10_000)
        )
        batches = (pd.DataFrame({"scope": 0, "a": a, "b": a + 1}) for a in source_nodes)
        tracemalloc.start()
        try:
            assert (
                sum(
                    map(
                        len,
                        _make_contraction_task(0, EDGES_PER_TASK, NODES_PER_TASK)(
                            batches
                        ),
                    )
                )
                == 2 * n_edges
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2_000_000) < 1.2 * measure_peak_memory(200_000)


def test_components_exceeding_task_node_limit_are_not_split(spark):
    edges_df = spark.range(597, numPartitions=2).selectExpr(
        "0L AS scope", "id AS a", "id + 3 AS b"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labels = connected_components(edges_df, nodes_per_task=20).collect()
    assert sorted(row.node for row in labels) == list(range(600))
    assert (
        len({row.component for row in labels})
        == len({(row.node % 3, row.component) for row in labels})
        == 3
    )

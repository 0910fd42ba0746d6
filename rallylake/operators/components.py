"""Connected components by repeated local contraction."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import join_dimension
from rallylake.sources.scratch import materialize

EDGES_PER_TASK = 2_000_000
NODES_PER_TASK = 100_000

_ROOTS_SCHEMA = "scope long, node long, root long"
_EDGES_PER_MERGE = 100_000


def connected_components(
    edges_df: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    level: int = 0,
    nodes_per_task: int = NODES_PER_TASK,
) -> DataFrame:
    """Label each ``node`` with a ``component``, given an edge list with bigint columns ``scope``, ``a`` and ``b``.

    Each scope is an independent graph. A component's label is an arbitrary node of that component.

    Each task contracts its edges into local components, at most ``edges_per_task`` at a time. A node seen by several
    tasks connects their roots, and the resulting, much smaller graph is solved recursively. Roots are chosen by a hash
    that varies by level, so even a long path shrinks by a constant factor per level (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).

    Task memory grows with the node count, so a chunk is also flushed once it reaches ``nodes_per_task``.
    """
    # Sorting keeps chunks deterministic across task retries. A node has one root per chunk, regardless of its degree.
    roots_df = materialize(
        edges_df.sortWithinPartitions("a", "scope", "b")
        .mapInPandas(
            _make_contraction_task(level, edges_per_task, nodes_per_task), _ROOTS_SCHEMA
        )
        .groupBy("scope", "node")
        .agg(F.collect_set("root").alias("roots"))
        .selectExpr(
            "scope",
            "node",
            "array_min(roots) AS root",
            "array_remove(roots, array_min(roots)) AS others",
        ),
        "roots",
    )
    root_edges_df = roots_df.selectExpr(
        "scope", "root AS a", "explode(others) AS b"
    ).distinct()
    # The approximate count only selects the next level's execution strategy; it does not affect correctness.
    node_count_sql = " + ".join(
        f"approx_count_distinct(xxhash64(scope, {endpoint}))" for endpoint in "ab"
    )
    edge_count, node_count = root_edges_df.selectExpr(
        "count(*)", node_count_sql
    ).first()
    if edge_count == 0:
        return roots_df.selectExpr("scope", "node", "root AS component")

    if edge_count <= edges_per_task and node_count <= nodes_per_task:
        components_df = root_edges_df.repartition(1).mapInPandas(
            _make_contraction_task(level + 1, edges_per_task), _ROOTS_SCHEMA
        )
    else:
        # Range partitioning co-locates a node's edges, but can still split those of a high-degree node.
        partitioned_df = root_edges_df.repartitionByRange(
            math.ceil(edge_count / edges_per_task), "a", "scope", "b"
        )
        components_df = connected_components(
            partitioned_df, edges_per_task, level + 1, nodes_per_task
        )
    labelled_df = join_dimension(
        roots_df, components_df.toDF("scope", "root", "component"), ["scope", "root"]
    )
    return labelled_df.selectExpr(
        "scope", "node", "coalesce(component, root) AS component"
    )


def _make_contraction_task(
    level: int, max_chunk_edges: int, max_chunk_nodes: float = math.inf
):
    """Build the ``mapInPandas`` function. It is a closure so that executors do not need this package installed.

    Rather than buffering a whole chunk, it incrementally merges incoming edges into one node-to-root edge per node.
    """
    min_merge_edges = min(_EDGES_PER_MERGE, max_chunk_nodes)

    def index_nodes(
        scopes: np.ndarray, endpoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scopes and nodes of the distinct endpoints in hash order, and each endpoint's index into them."""
        scope_codes, scopes = pd.factorize(scopes)
        codes, nodes = pd.factorize(endpoints)
        codes += np.tile(scope_codes * len(nodes), 2)
        codes, pairs = pd.factorize(codes)
        scopes = scopes[pairs // len(nodes)]
        nodes = nodes[pairs % len(nodes)]
        order = np.argsort(pd.util.hash_array(nodes ^ (level * 0x9E3779B9)))
        ranks = np.empty(len(order), dtype=np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        return scopes[order], nodes[order], ranks[codes]

    def merge_edges(buffer: list[np.ndarray]) -> None:
        """Run union-find on the buffered edges and replace them with a single array of scopes, nodes and roots."""
        edges = np.concatenate(buffer, axis=1)
        buffer.clear()
        scopes, nodes, endpoint_indices = index_nodes(edges[0], edges[1:].ravel())
        del edges

        parent = np.arange(len(nodes), dtype=np.int32)
        left, right = np.split(endpoint_indices, 2)
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        buffer.append(np.stack([scopes, nodes, nodes[parent]]))

    def flush_roots(buffer: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(
            buffer.pop().T, columns=["scope", "node", "root"], copy=False
        )

    def contract_partition(batches):
        buffer = []
        edge_count = 0
        merge_threshold = min_merge_edges
        for batch in batches:
            buffer.append(
                np.stack(
                    [batch[name].to_numpy() for name in ("scope", "a", "b")],
                    dtype=np.int64,
                )
            )
            edge_count += len(batch)
            if edge_count < min(merge_threshold, max_chunk_edges):
                continue
            merge_edges(buffer)
            node_count = buffer[0].shape[1]
            if edge_count >= max_chunk_edges or node_count >= max_chunk_nodes:
                yield flush_roots(buffer)
                edge_count = node_count = 0
            # Buffering at least as many new edges as there are nodes keeps the total merge cost linear.
            merge_threshold = edge_count + max(min_merge_edges, node_count)
        if edge_count:
            merge_edges(buffer)
            yield flush_roots(buffer)

    return contract_partition

"""Cluster similar texts into connected components using locality-sensitive hashing (LSH) on banded signatures.

Texts that match on a whole band share a *bucket*, and every similar pair in a bucket must end up connected. An
all-pairs comparison would be quadratic in a large cluster of near-duplicates, so clustering runs in two passes:

1. Each member is compared with the bucket's minimum member. This connects near-duplicates with one comparison each.
2. Buckets that still span multiple components are split into tiles of bounded size. Tiles only pair members of
   different components, and no tile is built within the bucket's largest component.

Bucket sizes are not capped. The result is the connected components of all similar pairs that share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    splitmix64,
    pack_by_shard,
    matrix_rows_to_binary,
    find_run_starts,
    unpack_column,
    align_batches_to_groups,
)
from rallylake.llm.buckets import MAX_BANDS, find_shared_buckets
from rallylake.llm.workspace import Workspace, get_shuffle_partitions
from rallylake.operators.components import connected_components
from rallylake.operators.joins import join_dimension

MAX_BLOCK_SIZE = 1024

_TEXT_BYTES_PER_CELL = 4 << 20
_PAIRS_PER_ROW = 1 << 16
_PAIRS_SCHEMA = "pairs long, left binary, right binary"
_TILE_KEY = ("bucket", "low_block", "high_block")


class Similarity(Protocol):
    """A similarity test, approximated by signatures of ``bands`` * ``band_bytes`` bytes."""

    bands: int
    band_bytes: int

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs worth verifying. Each row holds the bytes of one signature."""

    def confirm(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose ``texts`` are similar. ``left`` is sorted in ascending order."""


def cluster_by_similarity(
    work: Workspace,
    signatures: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_members: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Assign a ``component`` to each ``node`` that has an edge. The label is an arbitrary node of the component.

    ``signatures`` has a unique bigint ``node`` and a binary ``signature``. ``with_texts`` adds ``text`` to a subset of
    its rows; it is called once, for the nodes that share a bucket.
    """
    members = work.store(
        find_shared_buckets(work, signatures, similarity.bands, similarity.band_bytes),
        "members",
    )
    candidate_nodes = members.selectExpr(
        "explode(array(node, leader)) AS node"
    ).distinct()
    texts = with_texts(signatures.join(candidate_nodes, "node", "left_semi"))
    texts = work.store(
        texts.selectExpr("node", "signature", "text", "octet_length(text) AS size"),
        "texts",
    )
    verify = partial(
        _verify_candidates,
        work,
        texts,
        texts.agg(F.avg("size")).first()[0] or 0,
        similarity,
    )

    leader_pairs = (
        members.select("leader", "node")
        .distinct()
        .mapInArrow(_pack_pairs, _PAIRS_SCHEMA)
    )
    components = find_connected_components(work, verify(leader_pairs))

    tiles = (
        _build_pending_tiles(work, members, components, texts, block_members)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    cross_edges = verify(
        tiles.mapInArrow(
            partial(_generate_candidate_pairs, similarity=similarity), _PAIRS_SCHEMA
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else find_connected_components(
            work, cross_edges.unionByName(components.toDF("a", "b"))
        )
    )


def find_connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``a``, ``b``)."""
    return work.store(
        connected_components(edges.selectExpr("0L AS scope", "a", "b")).drop("scope"),
        "components",
    )


def with_component_min(components: DataFrame, column: str) -> DataFrame:
    """Add ``least``, the minimum of ``column`` within each ``component``."""
    return join_dimension(
        components,
        components.groupBy("component").agg(F.min(column).alias("least")),
        "component",
        "inner",
    )


def _build_pending_tiles(
    work: Workspace,
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    block_members: int,
) -> DataFrame:
    """Return a row per member and tile. Blocks outside a bucket's largest component come first and pair with all blocks."""
    labelled = members.filter("members > 2").join(components, "node", "left")
    labelled = work.store(
        labelled.selectExpr("bucket", "node", "coalesce(component, node) AS component"),
        "labelled",
    )
    bucket_layouts = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("core"),
            F.sum("count").alias("members"),
        )
        .filter("core.count < members")
        .selectExpr(
            "bucket",
            "core.component AS core",
            f"ceil((members - core.count) / {block_members}) AS outer_blocks",
            f"IF(members <= {block_members}, 0, ceil(core.count / {block_members})) AS core_blocks",
        )
    )
    in_core = "component = core AND core_blocks > 0"
    assignments = join_dimension(labelled, bucket_layouts, "bucket", "inner").join(
        texts.select("node", "signature"), "node"
    )
    assignments = assignments.selectExpr(
        "bucket",
        "node",
        "component",
        "signature",
        f"IF({in_core}, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS block",
        f"explode(sequence(0, outer_blocks + IF({in_core}, 0, core_blocks) - 1)) AS other",
    )
    return assignments.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield cross-component candidate pairs. Each pair is emitted only for its first matching band."""
    for tiles in align_batches_to_groups(batches, *_TILE_KEY):
        bucket, low_block, high_block, block, node, component = (
            tiles[name].to_numpy()
            for name in (*_TILE_KEY, "block", "node", "component")
        )
        signatures = unpack_column(tiles["signature"], np.uint8).reshape(len(tiles), -1)
        bands = matrix_rows_to_binary(
            signatures.reshape(-1, similarity.band_bytes)
        ).dictionary_encode()
        bands = bands.indices.to_numpy().reshape(len(tiles), -1)
        starts = find_run_starts(bucket, low_block, high_block)
        sizes = np.diff(starts, append=len(tiles))
        tile_end = np.repeat(starts + sizes, sizes)

        rows = np.arange(len(tiles))
        pair_buffer = []
        num_buffered = 0
        for offset in count(1):
            rows = rows[rows + offset < tile_end[rows]]
            is_tile_pair = (low_block[rows] == high_block[rows]) | (
                block[rows] != block[rows + offset]
            )
            left = rows[is_tile_pair & (component[rows] != component[rows + offset])]
            left = left[
                (bands[left] == bands[left + offset]).argmax(axis=1)
                == bucket[left] % MAX_BANDS
            ]
            left = left[
                similarity.plausible(signatures[left], signatures[left + offset])
            ]
            pair_buffer.append(np.sort([node[left], node[left + offset]], axis=0))
            num_buffered += len(left)
            if num_buffered >= _PAIRS_PER_ROW or not len(rows):
                yield _pack_pairs_row(*np.concatenate(pair_buffer, axis=1))
                pair_buffer, num_buffered = [], 0
            if not len(rows):
                break


def _pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _pack_pairs_row(*(column.to_numpy() for column in batch.columns))


def _pack_pairs_row(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "pairs": [len(left)],
            "left": matrix_rows_to_binary(left[np.newaxis]),
            "right": matrix_rows_to_binary(right[np.newaxis]),
        }
    )


def _assign_grid_cells(
    left: np.ndarray, right: np.ndarray, grid_size: int
) -> np.ndarray:
    """Partition pairs over a square grid, so a text is neither replicated per pair nor compared in a single task.

    One endpoint determines the row and the other the column. A high-degree node would skew its row, so its pairs are
    partitioned by the other endpoint alone.
    """
    _, node_indices, degrees = np.unique(
        [left, right], return_inverse=True, return_counts=True
    )
    left_degree, right_degree = degrees[node_indices.reshape(2, -1)]
    by_left = splitmix64(left) % grid_size**2
    by_right = splitmix64(right) % grid_size**2
    by_both = by_left % grid_size * grid_size + by_right % grid_size
    return np.select(
        [
            left_degree > grid_size * right_degree,
            right_degree > grid_size * left_degree,
        ],
        [by_right, by_left],
        by_both,
    )


def _verify_candidates(
    work: Workspace,
    texts: DataFrame,
    mean_size: float,
    similarity: Similarity,
    candidates: DataFrame,
) -> DataFrame:
    """Return the candidate pairs that pass the similarity test, as edges (``a``, ``b``).

    Pairs are partitioned into cells of roughly equal size, and each text is shuffled once to each cell that needs it.
    """
    candidates = work.store(candidates, "candidates")
    num_pairs = candidates.agg(F.sum("pairs")).first()[0] or 0
    grid_size = math.ceil(
        math.sqrt(
            max(
                2 * num_pairs * mean_size / _TEXT_BYTES_PER_CELL,
                get_shuffle_partitions(work.spark),
            )
        )
    )

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = unpack_column(batch["left"])
            right = unpack_column(batch["right"])
            yield pack_by_shard(
                _assign_grid_cells(left, right, grid_size), left=left, right=right
            )

    def get_cell_nodes(cell: pa.Table) -> pa.Table:
        nodes = np.union1d(unpack_column(cell["left"]), unpack_column(cell["right"]))
        return pa.table(
            {"cell": np.full(len(nodes), cell["lane"][0].as_py()), "node": nodes}
        )

    def verify_cell(cell: pa.Table, cell_texts: pa.Table) -> pa.Table:
        cell_texts = cell_texts.sort_by("node")
        nodes = cell_texts["node"].to_numpy()
        left, right = (
            np.searchsorted(nodes, unpack_column(cell[side]))
            for side in ("left", "right")
        )
        signatures = unpack_column(cell_texts["signature"], np.uint8).reshape(
            len(nodes), -1
        )
        order = np.argsort(left)
        order = order[
            similarity.plausible(signatures[left[order]], signatures[right[order]])
        ]
        order = order[
            similarity.confirm(
                cell_texts["text"].combine_chunks(), left[order], right[order]
            )
        ]
        pa.default_memory_pool().release_unused()
        return pa.table({"a": nodes[left[order]], "b": nodes[right[order]]})

    cells = candidates.mapInArrow(
        partition_pairs, "lane long, left binary, right binary"
    ).groupBy("lane")
    cell_texts = join_dimension(
        cells.applyInArrow(get_cell_nodes, "cell long, node long"),
        texts.drop("size"),
        "node",
        "inner",
    )
    return work.store(
        cells.cogroup(cell_texts.groupBy("cell")).applyInArrow(
            verify_cell, "a long, b long"
        ),
        "links",
    )

"""Find near-duplicate vectors by exact cosine similarity, in tiles that exit early once no pair can reach the threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.linking import find_connected_components, with_component_min
from rallylake.llm.sharding import with_hilbert_index
from rallylake.llm.workspace import (
    Workspace,
    deduplicate_by_id,
    get_shuffle_partitions,
    workspace,
)
from rallylake.operators.joins import join_dimension
from rallylake.operators.ordering import RowNumber, with_window_measures

_PATCH_ROWS = 256
_PRUNING_STAGES = 4
_BOX_AXES = 4
_CELL_BITS = 7
# The pruning tolerance is far larger than the rounding error of the rotation, so a true match is never pruned.
_EPSILON = 1e-9
_SCOPE_COLUMNS = ["group", "width"]


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Return each vector's integer id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two vectors with the same group and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false negatives. Each group is partitioned into blocks of ``block_rows`` nearby vectors,
    and two blocks are compared as a tile unless their bounding boxes are too far apart. A tile emits link counts and a
    spanning forest instead of all pairs. For uniformly distributed vectors, the tile count is quadratic in group size.

    A vector that is null, zero, has a null or non-finite element, or has a null group gets no links. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and empty
    input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must lie between -1 and 1.")
    group_key = F.col(group_column) if group_column else F.lit(0)
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        group_key.alias("group"),
    )
    with workspace(df.sparkSession) as work:
        vectors_df = deduplicate_by_id(vectors_df, "id", "vector")
        is_valid_vector = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        valid_df = vectors_df.filter(
            f"group IS NOT NULL AND {is_valid_vector}"
        ).withColumn("width", F.size("vector"))
        valid_df = work.store(valid_df, "usable")
        axes = df.sparkSession.sparkContext.broadcast(compute_principal_axes(valid_df))

        blocks = build_bounded_blocks(work, valid_df, axes, block_rows)
        work.release(valid_df)

        tile_keys = [*_SCOPE_COLUMNS, "low", "high"]
        tile_blocks_df = find_candidate_tiles(blocks, threshold).selectExpr(
            *tile_keys, "explode(array_distinct(array(low, high))) AS block"
        )
        tile_blocks_df = join_dimension(
            tile_blocks_df, blocks, ["block", *_SCOPE_COLUMNS], "inner"
        )
        grouped_tiles = (
            tile_blocks_df.select(*tile_keys, "members")
            .repartition(get_shuffle_partitions(work.spark), *tile_keys)
            .groupBy(*tile_keys)
        )
        schema = "node long, root long, links long"
        tile_clusters_df = work.store(
            grouped_tiles.applyInArrow(
                lambda tile: _cluster_tile(tile, axes.value, threshold), schema
            ),
            "found",
        )

        components_df = with_component_min(
            find_connected_components(
                work, tile_clusters_df.selectExpr("node AS a", "root AS b")
            ),
            "node",
        )
        linked_df = (
            tile_clusters_df.groupBy("node")
            .agg(F.sum("links").alias("n_links"))
            .join(components_df, "node")
        )
        component_id = F.coalesce("least", "id")
        result_df = vectors_df.join(
            linked_df, F.col("id") == F.col("node"), "left"
        ).select(
            F.col("id").alias(id_column),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )
        return work.keep(result_df, "verdicts")


def compute_principal_axes(valid_df: DataFrame) -> np.ndarray:
    """Return the uncentred PCA axes of the unit vectors of the most common ``width``, as columns by descending eigenvalue."""
    width = valid_df.agg(F.mode("width", deterministic=True)).first()[0] or 0

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["vector"], width))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(width * width), "moment": total.ravel()}
        )

    common_width_df = valid_df.filter(F.col("width") == width).select("vector")
    partial_moments_df = common_width_df.mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")["moment"]
    )
    return np.linalg.eigh(moments.to_numpy().reshape(width, width))[1][:, ::-1]


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rotated unit vectors on each side that may reach ``threshold`` with one on the other.

    Dot products are accumulated over one slice of dimensions at a time. By Cauchy-Schwarz, the remainder is at most the
    product of the two suffix norms, so a row is pruned as soon as none of its pairs can reach the threshold.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)))
    step = -(-left.shape[1] // _PRUNING_STAGES)
    for start in range(0, left.shape[1], step):
        end = start + step
        dot_products += left[rows, start:end] @ right[columns, start:end].T
        suffix_bound = np.outer(
            np.linalg.norm(left[rows, end:], axis=1),
            np.linalg.norm(right[columns, end:], axis=1),
        )
        is_candidate = dot_products + suffix_bound >= threshold - _EPSILON
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[row_mask][:, column_mask]
        if not len(rows):
            break
    return rows, columns


def build_bounded_blocks(
    work: Workspace, valid_df: DataFrame, axes: Broadcast, block_rows: int
) -> DataFrame:
    """Partition vectors into blocks along a Hilbert curve over the leading principal axes.

    Each block has its ``members`` and a bounding box from ``least`` to ``most``. The box covers the leading
    coordinates, plus the norm of the remaining ones as an extra dimension.
    """
    box_coordinates_udf = F.arrow_udf(
        lambda vector_array: _box_coordinates(vector_array, axes.value), "array<double>"
    )
    projected_df = work.store(
        valid_df.withColumn("place", box_coordinates_udf("vector")), "placed"
    )
    grid_cells = {
        f"cell_{axis}": F.expr(f"int((place[{axis}] + 1) / 2 * {2**_CELL_BITS - 1})")
        for axis in range(_BOX_AXES)
    }
    hilbert_df = with_hilbert_index(
        projected_df.withColumns(grid_cells), list(grid_cells), _CELL_BITS
    )
    numbered_df = with_window_measures(
        hilbert_df, _SCOPE_COLUMNS, ["curve_index", "id"], number=RowNumber()
    )
    box_min, box_max = (
        F.array(*(agg_fn(F.col("place")[axis]) for axis in range(_BOX_AXES + 1)))
        for agg_fn in (F.min, F.max)
    )
    blocks = numbered_df.groupBy(
        *_SCOPE_COLUMNS, F.expr(f"(number - 1) DIV {block_rows}").alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("number", "id", "vector"))).alias(
            "members"
        ),
        box_min.alias("least"),
        box_max.alias("most"),
    )
    blocks = work.store(blocks, "blocks")
    work.release(projected_df)
    return blocks


def find_candidate_tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the (``low``, ``high``) block pairs whose bounding boxes are close enough to contain a matching pair."""
    high_df = blocks.selectExpr(
        *_SCOPE_COLUMNS,
        "block AS high",
        "least",
        "most",
        "explode(sequence(0, block)) AS low",
    )
    low_df = blocks.selectExpr(
        *_SCOPE_COLUMNS, "block AS low", "least AS low_least", "most AS low_most"
    )
    gaps = (
        f"greatest(least[{axis}] - low_most[{axis}], low_least[{axis}] - most[{axis}], 0)"
        for axis in range(_BOX_AXES + 1)
    )
    squared_distance = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
    return join_dimension(high_df, low_df, ["low", *_SCOPE_COLUMNS], "inner").filter(
        squared_distance <= 2 - 2 * threshold + _EPSILON
    )


def _cluster_tile(blocks: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    members = blocks["members"].combine_chunks().flatten()
    ids = members.field("id").to_numpy()
    vectors = _to_scaled_matrix(members.field("vector"), blocks["width"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    rotated = _rotate_to_principal_axes(vectors, axes)
    first_block_size = len(blocks["members"][0])
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    count_per_node = partial(np.bincount, minlength=len(ids))

    for row_start in range(0, first_block_size, _PATCH_ROWS):
        row_vectors = rotated[
            row_start : min(row_start + _PATCH_ROWS, first_block_size)
        ]
        for column_start in range(
            row_start if len(blocks) == 1 else first_block_size, len(ids), _PATCH_ROWS
        ):
            rows, columns = find_candidate_rows(
                row_vectors,
                rotated[column_start : column_start + _PATCH_ROWS],
                threshold,
            )
            if not len(rows):
                continue
            rows = rows + row_start
            columns = columns + column_start
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            left, right = np.nonzero(
                (cosines >= threshold) & np.less.outer(rows, columns)
            )
            link_counts += count_per_node(rows[left]) + count_per_node(columns[right])
            roots = _union_components(roots, rows[left], columns[right])
    return pa.table({"node": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disconnected := roots[left] != roots[right]).any():
        left = roots[left[is_disconnected]]
        right = roots[right[is_disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _box_coordinates(vector_array: pa.Array, axes: np.ndarray) -> pa.Array:
    widths = pc.list_value_length(vector_array).to_numpy()
    coordinates = np.zeros((len(vector_array), _BOX_AXES + 1))
    for width in np.unique(widths):
        rotated = _rotate_to_principal_axes(
            _to_scaled_matrix(vector_array.filter(widths == width), width), axes
        )
        coordinates[widths == width, : min(width, _BOX_AXES)] = rotated[:, :_BOX_AXES]
        coordinates[widths == width, _BOX_AXES] = np.linalg.norm(
            rotated[:, _BOX_AXES:], axis=1
        )
    return pa.ListArray.from_arrays(
        np.arange(len(vector_array) + 1) * (_BOX_AXES + 1), coordinates.ravel()
    )


def _to_scaled_matrix(vector_array: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row losslessly by a power of two so squaring cannot overflow."""
    vectors = (
        vector_array.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vector_array), width)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_to_principal_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise vectors and rotate them onto ``axes``. Vectors of another width are not rotated, which weakens pruning."""
    unit_vectors = _l2_normalise(vectors)
    return unit_vectors @ axes if vectors.shape[1] == len(axes) else unit_vectors

"""Exact inner-product search by branch and bound on decomposed data (BOND).

Vectors are stored in columnar form, one array per dimension. A query scans the dimensions in descending order of its
component magnitudes. The minimum and maximum of each unscanned dimension bound its contribution to a score, and rows
that cannot reach the top k are pruned from the candidate bitmap (de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN
Search on Vertically Decomposed Data", 2002). Here each query requests the top k rows in each of several score windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.llm.batches import concat_ranges
from rallylake.operators.joins import join_dimension
from rallylake.sources.scratch import materialize

BLOCK_COMPONENTS = 1 << 22
MAX_SCORE = (1 << 63) - 1

# If both vectors have a norm below this threshold, every partial score is exact in double precision.
_LARGE_NORM_THRESHOLD = 1 << 26
# Prune candidates each time the gap between the score bounds halves, once it is below the spread of the partial scores.
_CHECKPOINTS = 2.0 ** -np.arange(1, 6)
_WAVE_GROWTH = 8


class VerticalBlock:
    """A columnar block of integer vectors, with the minimum and maximum of each dimension.

    Uses the fastest dtype that keeps every score exact: float32, float64 or Python integers.
    """

    def __init__(self, vectors: np.ndarray, max_query_norm: float):
        score_bound = np.linalg.norm(vectors, axis=1).max(initial=1) * max(
            max_query_norm, 1
        )
        dtype = (
            np.float32
            if score_bound < 1 << 23
            else np.float64 if score_bound < _LARGE_NORM_THRESHOLD**2 else object
        )
        self.columns = np.ascontiguousarray(vectors.T, dtype)
        ranges = np.array([vectors.min(axis=0), vectors.max(axis=0)])
        self.ranges = ranges.astype(object if dtype is object else np.int64)
        self.components_read = 0

    def search(
        self, query: np.ndarray, windows: np.ndarray, k: int, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` row indices and scores for each (floor, ceiling) window, by descending score.

        Only rows set in the ``candidates`` bitmap are considered. Ties are broken by ascending row index.
        """
        dim_order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        dim_bounds = np.sort(self.ranges[:, dim_order] * query[dim_order], axis=0)
        dim_bounds = np.hstack([dim_bounds, np.zeros((2, 1), dim_bounds.dtype)])
        min_remaining, max_remaining = np.cumsum(dim_bounds[:, ::-1], axis=1)[:, ::-1]
        bound_gaps = max_remaining - min_remaining
        checkpoints = sorted(
            {
                0,
                *np.searchsorted(-bound_gaps, -bound_gaps[0] * _CHECKPOINTS).tolist(),
                len(dim_order),
            }
        )

        floors, ceilings = windows.T.copy()
        rows, scores = np.arange(len(candidates)), np.zeros(
            len(candidates), self.columns.dtype
        )
        for start, end in pairwise(checkpoints):
            if not (num_candidates := np.count_nonzero(candidates)):
                break
            if 4 * num_candidates < len(rows):
                rows, scores, candidates = (
                    rows[candidates],
                    scores[candidates],
                    candidates[candidates],
                )
            scores += query[dim_order[start:end]].astype(scores.dtype) @ self._read(
                dim_order[start:end], rows
            )
            if bound_gaps[end] <= scores.max() - scores.min():
                min_gain = int(min_remaining[end])
                max_gain = int(max_remaining[end])
                candidates = _prune_candidates(
                    scores, candidates, min_gain, max_gain, floors, ceilings, k
                )

        ranked_indices = np.flatnonzero(candidates)
        ranked_indices = ranked_indices[
            np.argsort(-scores[ranked_indices], kind="stable")
        ]
        rows, scores = rows[ranked_indices], scores[ranked_indices].astype(np.int64)
        top_k_indices = (
            np.flatnonzero((floor <= scores) & (scores <= ceiling))[:k]
            for floor, ceiling in windows
        )
        return [(rows[indices], scores[indices]) for indices in top_k_indices]

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Read full columns while the candidate bitmap is dense, and only the remaining rows once it is sparse."""
        self.components_read += len(dimensions) * len(rows)
        if len(rows) == self.columns.shape[1]:
            return self.columns[dimensions]
        return self.columns[np.ix_(dimensions, rows)]


def top_k_in_windows(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` rows per query and window as ``query_id``, ``window``, ``rank``, ``row_id``, ``score``.

    Both inputs need a unique ``id``, an integer ``vector``, a ``scope`` and a ``tag``, all non-null. A query matches
    rows with the same scope and a different tag. Queries also need ``windows``, an array of inclusive ``floor`` and
    ``ceiling`` scores. Results are ranked by descending score, then ascending id. Shorter vectors are zero-padded.

    Within a scope, rows and queries are hash-partitioned into blocks of about ``block_components`` values, and each
    (row block, query block) pair forms a tile. Row blocks are scanned in waves of increasing size. After each wave, a
    window's ``k``-th highest score becomes its floor, so later tiles prune earlier and usually return nothing.
    Excluding ties, the number of rows to merge per query is logarithmic rather than linear in the number of blocks.
    """
    size_dfs = [
        df.groupBy("scope").agg(F.sum(F.size("vector") + 1).alias(size_col))
        for size_col, df in (("row_size", rows), ("query_size", queries))
    ]
    scopes = materialize(size_dfs[0].join(size_dfs[1], "scope"), "search-scopes")
    # Cap the row block size so that every core has work.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    row_components = min(
        block_components,
        (scopes.agg(F.sum("row_size")).first()[0] or 0) // num_cores + 1,
    )
    scopes = scopes.selectExpr(
        "scope",
        f"ceil(row_size / {row_components}) AS row_blocks",
        f"ceil(query_size / {block_components}) AS query_blocks",
    )
    totals = scopes.selectExpr(
        "max(row_blocks)", "sum(query_blocks)", "sum(row_blocks * query_blocks)"
    ).first()
    max_row_blocks, num_query_blocks, num_tiles = (total or 1 for total in totals)
    # Fix the partition count: AQE would coalesce partitions by input size, which is a poor proxy for compute cost here.
    num_tasks = min(
        4 * num_tiles,
        max(
            4 * num_cores,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )

    first_wave, *later_waves = _generate_waves(
        max_row_blocks, max(_WAVE_GROWTH, num_cores // num_query_blocks)
    )
    top_k_df = _keep_top_k(
        _scan_wave(rows, queries, scopes, first_wave, k, num_tasks), k
    )
    for wave in later_waves:
        top_k_df = materialize(top_k_df, "best-so-far")
        matches_df = _scan_wave(
            rows, with_raised_floors(queries, top_k_df, k), scopes, wave, k, num_tasks
        )
        top_k_df = _keep_top_k(matches_df.unionByName(top_k_df.drop("rank")), k)
    return top_k_df


def with_raised_floors(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Raise each window's floor to its ``k``-th score, if any. It stays inclusive, as a smaller id can win a tie."""
    kth_by_query = top_k_df.filter(F.col("rank") == k).groupBy(
        F.col("query_id").alias("id")
    )
    thresholds_df = kth_by_query.agg(
        F.expr("map_from_entries(collect_list(struct(window, score))) AS reached")
    )
    bounds_sql = "struct(greatest(bounds.floor, try_element_at(reached, number)) AS floor, bounds.ceiling AS ceiling)"
    windows = F.expr(f"transform(windows, (bounds, number) -> {bounds_sql})")
    return (
        queries.join(thresholds_df, "id", "left")
        .withColumn("windows", windows)
        .drop("reached")
    )


def _generate_waves(blocks: int, initial_size: int) -> Iterator[range]:
    start, stop = 0, initial_size
    while start < blocks:
        yield range(start, stop)
        start, stop = stop, stop * _WAVE_GROWTH


def _scan_wave(
    rows: DataFrame,
    queries: DataFrame,
    scopes: DataFrame,
    wave: range,
    k: int,
    num_tasks: int,
) -> DataFrame:
    """Return the top ``k`` matches per query and window from each tile whose row block is in ``wave``."""
    scopes = scopes.filter(f"row_blocks > {wave.start}")
    tile_keys = ("scope", "row_block", "query_block")
    tiled_rows = (
        join_dimension(rows, scopes, "scope", "inner")
        .withColumn("row_block", F.expr("pmod(xxhash64(id), row_blocks)"))
        .filter(F.col("row_block").between(wave[0], wave[-1]))
        .selectExpr(
            *rows.columns,
            "row_block",
            "explode(sequence(0, query_blocks - 1)) AS query_block",
        )
    )
    tiled_queries = join_dimension(queries, scopes, "scope", "inner").selectExpr(
        *queries.columns,
        f"explode(sequence({wave.start}, least(row_blocks, {wave.stop}) - 1)) AS row_block",
        "pmod(xxhash64(id), query_blocks) AS query_block",
    )
    # Re-alias the columns to avoid ambiguous references when queries and rows derive from the same DataFrame.
    tiled_queries = tiled_queries.toDF(*tiled_queries.columns)
    row_tiles, query_tiles = (
        df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_rows, tiled_queries)
    )
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {id_type}, window int, row_id {id_type}, score long"
    return row_tiles.cogroup(query_tiles).applyInArrow(partial(_scan_tile, k), schema)


def _keep_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "row_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _prune_candidates(
    scores: np.ndarray,
    candidates: np.ndarray,
    min_gain: int,
    max_gain: int,
    floors: np.ndarray,
    ceilings: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the candidates that can still reach the top ``k`` of any window.

    The unscanned dimensions add between ``min_gain`` and ``max_gain`` to each score. If at least ``k`` rows are
    guaranteed to fall within a window, its floor is raised in place to the ``k``-th highest of their lower bounds.
    """
    feasible_mask = np.zeros_like(candidates)
    for window_idx, (floor, ceiling) in enumerate(
        zip(floors.tolist(), ceilings.tolist())
    ):
        if max_gain - min_gain <= ceiling - floor:
            in_window_scores = scores[
                candidates
                & (scores >= floor - min_gain)
                & (scores <= ceiling - max_gain)
            ]
            if len(in_window_scores) >= k:
                floors[window_idx] = floor = (
                    int(np.partition(in_window_scores, -k)[-k]) + min_gain
                )
        feasible_mask |= (scores >= floor - max_gain) & (scores <= ceiling - min_gain)
    return feasible_mask & candidates


def _scan_tile(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    rows = rows.sort_by("id")
    if len(rows) and len(queries):
        row_vectors, query_vectors = _to_matrices([rows["vector"], queries["vector"]])
        tags = pc.unique(rows["tag"])
        row_tags, query_tags = (
            pc.index_in(table["tag"], tags).fill_null(-1).to_numpy()
            for table in (rows, queries)
        )
        windows = np.column_stack(pc.list_flatten(queries["windows"]).flatten())
        windows = np.split(
            windows, np.cumsum(pc.list_value_length(queries["windows"]))[:-1]
        )
        for row_indices, query_indices in product(
            _split_by_norm(row_vectors), _split_by_norm(query_vectors)
        ):
            block = VerticalBlock(
                row_vectors[row_indices],
                np.linalg.norm(query_vectors[query_indices], axis=1).max(),
            )
            block_tags = row_tags[row_indices]
            for query_idx in query_indices:
                results = block.search(
                    query_vectors[query_idx],
                    windows[query_idx],
                    k,
                    block_tags != query_tags[query_idx],
                )
                for window_idx, (top_k_indices, scores) in enumerate(results):
                    matches.append(
                        np.broadcast_arrays(
                            query_idx, window_idx, row_indices[top_k_indices], scores
                        )
                    )
    query_idx, window_idx, row_idx, score = np.concatenate(matches, axis=1)
    id_columns = {
        "query_id": queries["id"].take(query_idx),
        "row_id": rows["id"].take(row_idx),
    }
    return pa.table(
        {**id_columns, "window": window_idx.astype(np.int32), "score": score}
    )


def _split_by_norm(vectors: np.ndarray) -> list[np.ndarray]:
    """Split vector indices into small-norm and large-norm groups to isolate the slow arithmetic of the latter."""
    is_small_norm = np.linalg.norm(vectors, axis=1) < _LARGE_NORM_THRESHOLD
    return [
        np.flatnonzero(mask) for mask in (is_small_norm, ~is_small_norm) if mask.any()
    ]


def _to_matrices(columns: Sequence[pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    matrices = [
        np.zeros((len(column), max(map(np.max, lengths))), np.int64)
        for column in columns
    ]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.repeat(np.arange(len(column)), length), concat_ranges(length)] = (
            pc.list_flatten(column)
        )
    return matrices

"""Find signatures that share an LSH band bucket.

Almost every bucket has a single member, so exploding the bands into one Spark row each would be wasteful. Instead they
are packed into shards (the ``lane`` column) by bucket and sorted there, and only members of shared buckets become rows.

Each batch pre-aggregates its buckets and sends one entry to each bucket's shard: the minimum node and the member count.
The other members are already known to share the bucket and can go to any shard, so hot buckets do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rallylake.llm.batches import (
    split_batches_by_bytes,
    splitmix64,
    pack_by_shard,
    find_run_starts,
    unpack_column,
)
from rallylake.llm.workspace import Workspace, get_shuffle_partitions
from rallylake.operators.joins import join_dimension

MAX_BANDS = 1024
ENTRIES_PER_SHARD = 1 << 18

_SHARDS_PER_PARTITION = 4


def find_shared_buckets(
    work: Workspace,
    signatures: DataFrame,
    bands: int,
    band_bytes: int,
    entries_per_lane: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return each non-leader ``node`` of a ``bucket``, with the ``leader`` (minimum node) and the ``members`` count.

    ``signatures`` must have a unique bigint ``node`` and a binary ``signature``. It must be materialized, so that a
    retried task produces the same batches. The low bits of a bucket id hold the band index.
    """
    num_shards = math.ceil(signatures.count() * bands / entries_per_lane)
    num_shards = max(
        num_shards, _SHARDS_PER_PARTITION * get_shuffle_partitions(work.spark)
    )
    shard_bands = partial(
        deal_bands,
        bands=bands,
        band_bytes=band_bytes,
        lanes=num_shards,
        batch_entries=entries_per_lane,
    )
    sharded_df = signatures.select("node", "signature").mapInArrow(
        shard_bands, "lane long, bucket binary, node binary, n binary"
    )
    shared_df = work.store(
        sharded_df.groupBy("lane").applyInArrow(
            _find_shared_buckets_in_shard, "bucket long, node long, n long"
        ),
        "shared",
    )
    leaders_df = shared_df.filter("n > 0").toDF("bucket", "leader", "members")
    return join_dimension(
        shared_df.filter("n = 0").drop("n"), leaders_df, "bucket", "inner"
    )


def deal_bands(
    batches: Iterator[pa.RecordBatch],
    bands: int,
    band_bytes: int,
    lanes: int,
    batch_entries: int,
) -> Iterator[pa.RecordBatch]:
    """Hash bands to buckets and pack them by shard. ``n`` is the bucket's size in the batch for its leader, else 0."""
    for batch in split_batches_by_bytes(
        batches, "signature", batch_entries * band_bytes
    ):
        buckets = _hash_bands(
            unpack_column(batch["signature"], np.uint8).reshape(-1, band_bytes)
        )
        buckets = buckets & -MAX_BANDS | np.tile(np.arange(bands), len(batch))
        nodes = np.repeat(batch["node"].to_numpy(), bands)
        buckets, nodes, sizes = _assign_bucket_leaders(
            buckets, nodes, np.ones(len(nodes), np.int32)
        )
        shard_ids = splitmix64(np.where(sizes > 0, buckets, nodes)) % np.uint64(lanes)
        yield pack_by_shard(
            shard_ids, bucket=buckets, node=nodes, n=sizes.astype(np.int32)
        )


def _find_shared_buckets_in_shard(lane: pa.Table) -> pa.Table:
    buckets = unpack_column(lane["bucket"])
    nodes = unpack_column(lane["node"])
    sizes = unpack_column(lane["n"], np.int32)
    is_batch_leader = sizes > 0
    merged = _assign_bucket_leaders(
        buckets[is_batch_leader], nodes[is_batch_leader], sizes[is_batch_leader]
    )
    is_shared = merged[-1] != 1
    columns = [
        np.append(new[is_shared], old[~is_batch_leader])
        for new, old in zip(merged, (buckets, nodes, sizes))
    ]
    return pa.table(columns, ["bucket", "node", "n"])


def _assign_bucket_leaders(
    buckets: np.ndarray, nodes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort entries by bucket, assigning each bucket's total size to its minimum node and 0 to the other nodes."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    nodes = nodes[order]
    sizes = sizes[order].astype(np.int64)
    duplicate_idx = np.flatnonzero(buckets[1:] == buckets[:-1])
    shared_idx = np.union1d(duplicate_idx, duplicate_idx + 1)
    starts = find_run_starts(buckets[shared_idx])
    min_nodes = np.repeat(
        np.minimum.reduceat(nodes[shared_idx], starts),
        np.diff(starts, append=len(shared_idx)),
    )
    totals = np.add.reduceat(sizes[shared_idx], starts)
    sizes[shared_idx] = 0
    sizes[shared_idx[nodes[shared_idx] == min_nodes]] = totals
    return buckets, nodes, sizes


def _hash_bands(bands: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(bands), np.uint64)
    for word in np.pad(bands, ((0, 0), (0, -bands.shape[1] % 8))).view("<u8").T:
        hashes = splitmix64(hashes ^ word)
    return hashes.view(np.int64)

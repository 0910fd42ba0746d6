"""Test LSH bucketing of packed bands against a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rallylake.llm.buckets import MAX_BANDS, deal_bands, find_shared_buckets
from rallylake.llm.workspace import workspace
from rallylake.sources.scratch import create_literal_df


@pytest.mark.parametrize("band_bytes", [6, 11])
def test_bucket_members_match_dict_reference(spark, band_bytes):
    rng = random.Random(5)
    values = [bytes(band_bytes - 2) + rng.randbytes(2) for _ in range(500)] + [
        bytes(band_bytes)
    ] * 250
    bands_by_node = {
        node: rng.choices(values, k=3)
        for node in rng.sample(range(-(2**40), 2**40), 600)
    }
    buckets = defaultdict(list)
    for node, node_bands in sorted(bands_by_node.items()):
        for band, value in enumerate(node_bands):
            buckets[band, value].append(node)
    expected = [
        (band, node, nodes[0], len(nodes))
        for (band, _), nodes in buckets.items()
        for node in nodes[1:]
    ]

    rows = [(node, b"".join(node_bands)) for node, node_bands in bands_by_node.items()]
    signatures_df = create_literal_df(
        spark, rows, "node long, signature binary"
    ).repartition(3)
    with workspace(spark) as work:
        members_df = find_shared_buckets(
            work, signatures_df, 3, band_bytes, entries_per_lane=50
        )
        actual = members_df.selectExpr(
            f"pmod(bucket, {MAX_BANDS})", "node", "leader", "members"
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_hot_bucket_is_balanced_across_partitions():
    batch = pa.record_batch({"node": range(20_000), "signature": [b"same"] * 20_000})
    entry_counts = Counter()
    for output_batch in deal_bands(
        iter([batch]), bands=1, band_bytes=4, lanes=20, batch_entries=1000
    ):
        for row in output_batch.to_pylist():
            entry_counts[row["lane"]] += len(row["node"]) // 8
    assert entry_counts.total() == 20_000 and max(entry_counts.values()) < 1200

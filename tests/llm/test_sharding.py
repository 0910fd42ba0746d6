from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest

from rallylake.llm.queries import document_shards, read_documents
from rallylake.llm.sharding import (
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)
from rallylake.sources.scratch import create_literal_df


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    curve_indices = [
        row.curve_index for shard_rows in shards.values() for row in shard_rows
    ]
    assert curve_indices == sorted(curve_indices)
    return shards


@pytest.mark.parametrize("axes, bits", [("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    schema = ", ".join([*(f"{axis} int" for axis in axes), "cell array<int>"])
    df = create_literal_df(spark, [(*cell, cell) for cell in cells], schema)
    path = sorted(
        (row.curve_index, row.cell)
        for row in with_hilbert_index(df, list(axes), bits).collect()
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_shards_preserve_locality_in_every_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS x", "printf('s%02d', id DIV 32) AS y"
    )
    write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards")
    )
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert len(shards) == 16
    assert all(
        len({row.x for row in rows}) == len({row.y for row in rows}) == 8
        for rows in shards.values()
    )


@pytest.mark.parametrize("weight", [None, "weight"])
def test_shards_are_balanced_with_skew_nulls_and_duplicates(spark, weight):
    rng = random.Random(1)
    rows = [
        (
            n,
            "hot" if n % 3 else rng.choice(["a", 'é"', None]),
            rng.randint(0, 50),
            "x",
            "y",
        )
        for n in range(400)
    ]
    rows += [rows[0], (None, None, None, None, None)]
    df = create_literal_df(
        spark, rows, "doc_id long, source string, weight long, shard string, row string"
    )
    sharded_df = assign_hilbert_shards(df, ["source"], 7, weight=weight)
    assert sharded_df.columns == [
        "doc_id",
        "source",
        "weight",
        "row",
        "curve_index",
        "shard",
        "slot",
    ]
    shards = group_by_shard(sharded_df.collect())
    assert sorted(shards) == list(range(7)) and sum(map(len, shards.values())) == len(
        rows
    )
    loads = [
        sum((row.weight or 0) if weight else 1 for row in shard_rows)
        for shard_rows in shards.values()
    ]
    assert max(loads) - min(loads) <= (100 if weight else 1)


def test_document_shards_query_matches_python_reference(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, small_dir).collect()
    }
    rows = sorted(
        document_shards(spark, small_dir).collect(),
        key=lambda r: (r.curve_index, r.text_crc32, r.doc_id),
    )
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    shards = [index * 24 // len(rows) for index in range(len(rows))]
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, n - shards.index(shard)) for n, shard in enumerate(shards)
    ]

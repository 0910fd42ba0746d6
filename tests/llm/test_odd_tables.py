"""Test every operator on empty tables and on rows where all columns except the ID are null."""

from __future__ import annotations

import hashlib
from functools import partial

import pytest

import corpus_pipeline
from rallylake.llm import queries
from rallylake.sources.scratch import create_literal_df
from tests.support import collect_concurrently

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Expected values from each query for both null rows. The pipeline drops both rows.
EXPECTED_FOR_NULL_ROWS = {
    corpus_pipeline.run: None,
    queries.repeated_passages: {
        "n_bytes": 0,
        "n_removed": 0,
        "n_spans": 0,
        "kept_sha256": EMPTY_SHA256,
    },
    queries.deduplicated_lines: {"text": None, "n_removed": 0},
    queries.near_duplicate_documents: {"n_shingles": 0, "kept": True},
    queries.near_duplicate_embeddings: {"n_links": 0, "kept": True},
    queries.pseudonymised_documents: {"text": None, "n_replaced": 0},
    queries.document_shards: {"size": 8, "text_crc32": 0, "slot": 0},
    queries.document_quality: {"quality_score": 0, "kept": False},
    queries.token_round_trip: {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
    queries.packed_pieces: {"piece": 0, "length": 1},
    queries.exact_duplicate_groups: {
        "keep_id": 1,
        "group_size": 2,
        "text_sha256": EMPTY_SHA256,
    },
    queries.tokenizer_alignment: {
        "n_a": 0,
        "n_links": 0,
        "n_best": 0,
        "count_sum": 0,
        "groups_sha256": "",
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {row_count: str(tmp_path_factory.mktemp("odd")) for row_count in (0, 2)}
    for row_count, data_dir in data_dirs.items():
        for table, schema in SCHEMAS.items():
            rows = [
                (row_id, *[None] * schema.count(",")) for row_id in range(row_count)
            ]
            create_literal_df(spark, rows, schema).write.parquet(
                f"{data_dir}/{table}.parquet"
            )
    return collect_concurrently(
        {
            (query, n): partial(query, spark, data_dirs[n])
            for query in EXPECTED_FOR_NULL_ROWS
            for n in data_dirs
        }
    )


@pytest.mark.parametrize("query", EXPECTED_FOR_NULL_ROWS)
def test_empty_input_returns_no_rows(results, query):
    assert results[query, 0].result() == []


@pytest.mark.parametrize("query", EXPECTED_FOR_NULL_ROWS)
def test_null_rows_produce_expected_output(results, query):
    expected = EXPECTED_FOR_NULL_ROWS[query]
    rows = results[query, 2].result()
    assert len(rows) == (2 if expected else 0) and all(
        expected.items() <= row.items() for row in rows
    )


def test_concurrent_operators_restore_session_config(spark, results):
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )

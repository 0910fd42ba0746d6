from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest

from rallylake.llm import queries
from rallylake.llm.exact_dedup import find_exact_duplicates, fold_case_and_spaces
from tests.llm.corpora import documents


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force_when_group_spans_multiple_ranges(
    spark, keep, choose
):
    long_text = "é" * 300_000
    rows = [
        (n, "a very common text" if n % 4 else f"a very common text {n % 28}")
        for n in range(-50, 400)
    ]
    rows += [
        (500, None),
        (501, ""),
        (502, " "),
        (503, long_text),
        (504, long_text),
        (505, long_text + "."),
        (None, " "),
    ]
    rows += [(506, "twice"), (506, "twice"), (None, "nameless")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), n == ids.index(keep_id), digest)
            for n, doc_id in enumerate(ids)
        )

    result_df = find_exact_duplicates(documents(spark, rows, clashing=True), keep)
    assert Counter(map(tuple, result_df.collect())) == expected


def test_deduplicates_on_normalised_text(spark):
    docs_df = documents(spark, [(1, "Two  Words\n"), (2, "two words"), (3, "twowords")])
    result_df = find_exact_duplicates(docs_df, normalise=fold_case_and_spaces)
    assert sorted((row.doc_id, row.keep_id) for row in result_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_duplicate_groups(spark, medium_dir).collect())
    ) == sorted(expected)

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from rallylake.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    junk,
    prose,
)
from tests.support import collect_concurrently


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(13)
    footer = "Sign up for the weekly letter of the club."
    article = prose(rng, 1, 400)
    near_duplicate = apply_random_edits(rng, article, 2).replace(" the ", "\nthe ")
    texts = {n: f"{prose(rng)}\n{footer}" for n in range(80)} | {
        100 + n: junk(rng) for n in range(20)
    }
    # The email address is synthetic.
    texts |= {
        200: article,
        201: near_duplicate,
        202: texts[5],
        203: f"{prose(rng)} Write to kim.7@mail.example.com now.",
    }
    rows = [*texts.items(), (300, None), (301, ""), (None, prose(rng)), (200, article)]
    docs_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "0L AS n_chars", "'extra' AS removed_lines"
    )

    stage_outputs, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.columns == input_columns
        stage_outputs[name] = dict(docs_df.select("doc_id", "text").collect())

    assert set(stage_outputs["quality"]) == {*range(80), 200, 201, 202, 203, None}
    assert set(stage_outputs["line_dedup"]) == {*range(80), 200, 201, 203}
    assert [
        doc_id for doc_id, text in stage_outputs["line_dedup"].items() if footer in text
    ] == [0]
    assert (
        set(stage_outputs["near_dedup"])
        == set(stage_outputs["pii"])
        == {*range(80), 200, 203}
    )
    assert [
        doc_id
        for doc_id, text in stage_outputs["pii"].items()
        if text != stage_outputs["near_dedup"][doc_id]
    ] == [203]
    assert "kim.7" not in stage_outputs["pii"][203]
    assert (
        docs_df.filter(
            "n_chars = length(text) AND removed_lines = 'extra' AND row = 'extra'"
        ).count()
        == 82
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        stage_outputs["pii"]
    )


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(14)
    return {
        1: None,
        2: "",
        3: prose(rng, lines=3000),
        **{10 + n: prose(rng) for n in range(30)},
    }


@pytest.fixture(scope="module")
def each_stage_alone(spark, odd_texts):
    rows = [*odd_texts.items(), (10, odd_texts[10]), (None, prose(random.Random(15)))]
    input_dfs = {
        "odd": documents(spark, rows, clashing=True),
        "empty": documents(spark, [], clashing=True),
    }
    stages = dict(corpus_pipeline.STAGES)
    return collect_concurrently(
        {
            (name, dataset): partial(stages[name], spark, input_dfs[dataset], "")
            for name in stages
            for dataset in input_dfs
        }
    )


@pytest.mark.parametrize(
    "stage, dropped, extra",
    [
        ("quality", [1, 2], [10, None]),
        ("line_dedup", [], []),
        ("near_dedup", [], []),
        ("pii", [], [10, None]),
    ],
)
def test_isolated_stage_keeps_expected_edge_case_rows_unchanged(
    each_stage_alone, odd_texts, stage, dropped, extra
):
    rows = each_stage_alone[stage, "odd"].result()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        [*odd_texts, *extra]
    ) - Counter(dropped)
    for row in rows:
        assert row["text"] == odd_texts.get(row["doc_id"], row["text"])
        assert list(row.items())[2:] == [(name, "extra") for name in CLASHING_COLUMNS]
    assert each_stage_alone[stage, "empty"].result() == []


def test_isolated_packing_stage_covers_every_edge_case_document(
    each_stage_alone, odd_texts
):
    pieces = each_stage_alone["packing", "odd"].result()
    assert sorted(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == sorted(
        odd_texts
    )
    assert [piece["length"] for piece in pieces if piece["doc_id"] < 3] == [1, 1]
    assert sum(piece["length"] == 2048 for piece in pieces) > 50
    assert each_stage_alone["packing", "empty"].result() == []

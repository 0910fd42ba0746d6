from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rallylake.llm import line_dedup
from rallylake.llm.edit_join import generate_candidate_pairs
from rallylake.llm.line_dedup import (
    LineSimilarity,
    edit_distance,
    normalise_lines,
    remove_duplicate_lines,
    compute_simhashes,
)
from rallylake.llm.queries import deduplicated_lines, read_documents
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    connected_components,
    prose,
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def is_similar(left: str, right: str, similarity: LineSimilarity) -> bool:
    max_distance = (1 - similarity.threshold) * max(len(left), len(right))
    return (
        abs(len(left) - len(right)) <= max_distance
        and edit_distance(left, right) <= max_distance
    )


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    """Add synthetic typos to a line, either evenly spaced or at its ends to maximise the alignment shift."""
    if rng.random() < 0.4:
        prefix_edits = rng.choice([0, num_edits // 2, num_edits])
        suffix_edits = num_edits - prefix_edits
        return rng.choice(
            [
                "ж" * prefix_edits + line[: len(line) - suffix_edits],
                line[prefix_edits:] + "ж" * suffix_edits,
            ]
        )
    chars = list(line)
    edit_templates = rng.choice([["ж"], [""], ["{}ж"], ["ж", "", "{}ж"]])
    for position in (i * len(line) // num_edits for i in range(num_edits)):
        chars[position] = rng.choice(edit_templates).format(line[position])
    return "".join(chars)


def brute_force(texts: dict, similarity: LineSimilarity) -> dict:
    line_keys = [
        (doc_id, line_index)
        for doc_id in sorted(texts)
        for line_index in range((texts[doc_id] or "").count("\n") + 1)
    ]
    lines = normalise_lines(
        pa.array(
            [
                line
                for doc_id in sorted(texts)
                for line in (texts[doc_id] or "").split("\n")
            ]
        )
    )
    lines_by_key = {
        key: line for key, line in zip(line_keys, lines.to_pylist()) if line
    }
    edges = [
        pair
        for pair in combinations(lines_by_key, 2)
        if is_similar(*map(lines_by_key.get, pair), similarity)
    ]
    removed_keys = [
        key
        for key, canonical_key in connected_components(lines_by_key, edges).items()
        if key != canonical_key
    ]
    return {
        doc_id: [
            line_index
            for line_doc_id, line_index in removed_keys
            if line_doc_id == doc_id
        ]
        for doc_id in texts
    }


def test_edit_distance_matches_dp_reference():
    rng = random.Random(8)
    for _ in range(1500):
        left, right = (
            "".join(rng.choices("abé", k=rng.randint(0, 14))) for _ in range(2)
        )
        assert edit_distance(left, right) == reference_edit_distance(left, right)


def test_banded_edit_distance_is_exact_within_band_and_never_underestimates(
    monkeypatch,
):
    monkeypatch.setattr(line_dedup, "_FIRST_BAND", 1)
    rng = random.Random(8)
    for _ in range(3000):
        left = "".join(rng.choices("abé", k=rng.randint(1, 40)))
        right = rng.choice(
            [
                add_typos(rng, left, rng.randint(1, len(left))),
                left[::-1][: rng.randint(0, 40)],
            ]
        )
        band = rng.randint(1, 9)
        expected = reference_edit_distance(left, right)
        for actual in (
            edit_distance(left, right, band),
            edit_distance(right, left, band),
        ):
            assert actual == expected if expected <= band else actual >= expected
        assert line_dedup.within_distance(left, right, 2 * band) == (
            expected <= 2 * band
        )


def test_detects_near_duplicate_million_character_lines(spark):
    rng = random.Random(13)
    line = prose(rng, 1, 200_000)[:1_000_000]
    rows = [
        (1, f"start {line} end"),
        (2, f"another {apply_random_edits(rng, line, 50)} finish"),
    ]
    result_df = remove_duplicate_lines(documents(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert dict(result_df.collect()) == {1: [], 2: [0]}


def test_blocking_achieves_90_percent_near_duplicate_recall(spark, medium_dir):
    def collect_removed_lines(df) -> set:
        return set(df.selectExpr("doc_id", "explode(removed_lines)").collect())

    docs_df = read_documents(spark, medium_dir)
    detected = collect_removed_lines(deduplicated_lines(spark, medium_dir))
    exact_duplicates = collect_removed_lines(
        remove_duplicate_lines(docs_df, LineSimilarity(threshold=1))
    )
    all_duplicates = collect_removed_lines(
        remove_duplicate_lines(docs_df, LineSimilarity(exhaustive=True))
    )
    assert (
        exact_duplicates <= detected <= all_duplicates
        and len(detected - exact_duplicates)
        >= 0.9 * len(all_duplicates - exact_duplicates)
        > 100
    )


def test_normalisation_lowercases_and_strips_punctuation_and_extra_whitespace():
    lines = pa.array(["  Été,   2024 — FIN!\r", "---", "", " a", "a ", " b"])
    assert normalise_lines(lines).to_pylist() == ["été 2024 fin", "", "", "a", "a", "b"]


def test_simhash_hamming_distance_is_small_only_for_similar_lines():
    rng = random.Random(9)
    long_line = prose(rng, 1, 700)
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E80)))
    lines = normalise_lines(
        pa.array(
            [
                long_line,
                apply_random_edits(rng, long_line, 2),
                prose(rng, 1, 700),
                cjk_line,
                cjk_line[1:],
            ]
        )
    )
    bits = np.unpackbits(compute_simhashes(lines, blocks=12), axis=1)
    assert (
        (bits[0] != bits[1]).sum() < 20
        and (bits[3] != bits[4]).sum() < 20
        and (bits[0] != bits[2]).sum() > 180
    )


def test_keeps_one_line_per_duplicate_group(spark):
    rng = random.Random(10)
    boilerplate = prose(rng, 1, 300)
    sentence = (
        "Several plainly different longish phrases follow another through lengthy"
    )
    texts = {
        1: "Page made on 2024-01-05 by the federation office\n\n---\nOwn line\nOWN LINE!",
        2: "\n---\npage made on 2024-03-07, by the federation office.\r\nSecond own line",
        3: sentence,
        4: " ".join(reversed(sentence.split())),
        5: sentence,
        6: None,
        7: "",
        8: prose(rng, 1, 100_000),
    }
    texts |= {
        10
        + n: f"{prose(rng, 2, 12)}\n{apply_random_edits(rng, boilerplate, rng.randint(0, 3))}"
        for n in range(60)
    }
    rows = [*texts.items(), (None, sentence), (3, sentence)]

    result = remove_duplicate_lines(
        documents(spark, rows, clashing=True), block_members=8
    )
    assert result.columns == ["doc_id", "text", *CLASHING_COLUMNS, "removed_lines"]
    result = result.collect()
    assert len(result) == len(texts)
    assert {row.doc_id: row.removed_lines for row in result} == brute_force(
        texts, LineSimilarity()
    )
    cleaned = {row.doc_id: row.text for row in result}
    assert (
        cleaned[1]
        == "Page made on 2024-01-05 by the federation office\n\n---\nOwn line"
    )
    assert cleaned[2] == "\n---\nSecond own line"
    assert [cleaned[doc_id] for doc_id in range(3, 9)] == [
        sentence,
        texts[4],
        "",
        None,
        "",
        texts[8],
    ]
    assert sum(cleaned[10 + n].count("\n") == 2 for n in range(60)) <= 3


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.85, 0.95, 1])
def test_candidate_generation_has_no_false_negatives(threshold):
    rng, similarity, lines = random.Random(11), LineSimilarity(threshold), []
    for length in (*range(1, 30), 40, 41, 71, 80, 99, 200, 233, 700):
        line = prose(rng, 1, length)[:length]
        max_edits = int((1 - similarity.threshold) * length)
        lines += [
            line,
            *(
                add_typos(rng, line, max_edits + extra_edits)
                for extra_edits in (0, 0, 0, 0, 0, 1)
            ),
        ]
    indexes = np.arange(len(lines))
    batches = generate_candidate_pairs(lines, indexes, indexes, similarity.threshold)
    candidate_pairs = [pair for batch in batches for pair in zip(*batch)]

    actual = {
        (min(i, j), max(i, j))
        for i, j in candidate_pairs
        if similarity.similar(lines[i], lines[j])
    }
    assert actual == {
        pair
        for pair in combinations(indexes, 2)
        if is_similar(lines[pair[0]], lines[pair[1]], similarity)
    }


@pytest.mark.parametrize("word_counts", [(2, 5, 9, 14, 30, 70), (12,)])
def test_exhaustive_join_removes_near_duplicates_regardless_of_simhash_distance(
    spark, word_counts
):
    rng = random.Random(12)
    lines = [prose(rng, 1, rng.choice(word_counts)) for _ in range(50)]
    lines += [
        add_typos(rng, line, len(line) * rng.randint(10, 17) // 100)
        for line in lines * 2
    ]
    lines += [apply_random_edits(rng, line, 1) for line in lines[:90]]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}

    result_df = remove_duplicate_lines(
        documents(spark, list(texts.items())), LineSimilarity(exhaustive=True)
    )
    assert dict(result_df.select("doc_id", "removed_lines").collect()) == brute_force(
        texts, LineSimilarity()
    )

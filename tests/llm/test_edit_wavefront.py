"""Test batched edit distances against a pairwise dynamic programming (DP) reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rallylake.llm.edit_wavefront import (
    LANES_PER_BATCH,
    edit_distances,
    batch_by_length,
)
from rallylake.llm.line_dedup import LineSimilarity

WIDE_ALPHABET = "".join(map(chr, range(0x4E00, 0x4E00 + 700))) + "a\0\U0001f600"


def full_table(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, alphabet: str, edit_rate: float
) -> str:
    def edit_char(char: str) -> str:
        return rng.choice(["", rng.choice(alphabet), char + rng.choice(alphabet)])

    return "".join(
        edit_char(char) if rng.random() < edit_rate else char for char in text
    )


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefghé", WIDE_ALPHABET], ids=len)
def test_edit_distances_match_dp_reference(alphabet):
    rng = random.Random(1)
    lengths = [0, 1, 2, 63, 64, 65, 128, 129, 200]
    left_texts = [
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in lengths
    ]
    right_texts = [
        "".join(rng.choices(alphabet, k=length)) for _ in lengths for length in lengths
    ]
    right_texts += [apply_random_edits(rng, text, alphabet, 0.2) for text in left_texts]
    assert edit_distances(left_texts * 2, right_texts).tolist() == list(
        map(full_table, left_texts * 2, right_texts)
    )


def test_handles_empty_strings_and_empty_input():
    assert edit_distances([], []).tolist() == []
    assert (
        edit_distances(["", ""], ["", "abc"]).tolist()
        == edit_distances(["", "abc"], ["", ""]).tolist()
        == [0, 3]
    )


def test_batches_are_bounded_and_group_similar_lengths():
    lengths = np.append(np.random.default_rng(2).integers(1, 3000, 5000), 10**6)
    batches = batch_by_length(lengths)
    assert sorted(np.concatenate(batches)) == list(range(len(lengths)))
    for batch in batches:
        assert lengths[batch].max() < 2 * lengths[batch].min()
        assert (lengths[batch[1:]] // 64 + 1).sum() < LANES_PER_BATCH


@pytest.mark.parametrize("threshold", [1 / 3, 0.85, 1])
def test_batched_similarity_check_matches_pairwise_check(threshold):
    rng = random.Random(3)
    similarity = LineSimilarity(threshold)
    lines = [
        "".join(rng.choices("abcdefg", k=rng.randrange(1, 300))) for _ in range(600)
    ]
    lines += [
        apply_random_edits(rng, line, "abcdefg", rng.choice([0, 0.1, 0.17, 0.25, 1]))
        for line in lines
    ]
    left, right = np.arange(600), np.arange(600, 1200)
    expected = [similarity.similar(lines[i], lines[j]) for i, j in zip(left, right)]
    assert similarity.confirm(pa.array(lines), left, right).tolist() == expected
    assert 0 < sum(expected) < 600
    assert similarity.confirm(pa.array(lines), left[:0], right[:0]).tolist() == []

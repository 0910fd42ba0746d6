from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from rallylake.llm import queries
from rallylake.llm.minhash import (
    ShingleSimilarity,
    find_near_duplicates,
    compute_minhash_signatures,
)
from tests.llm.corpora import documents, apply_random_edits, connected_components, prose


def brute_force(texts: dict, threshold_percent: int) -> list:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (intersection_size := len(a & b))
        and 100 * intersection_size
        >= threshold_percent * (len(a) + len(b) - intersection_size)
    ]
    component_ids = connected_components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_fill_every_bin_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hash_pools = rng.integers(0, 2**63, (200, size + size // 4), np.uint64)
    hashes = np.concatenate([hash_pools[:, :size], hash_pools[:, size // 4 :]]).ravel()
    signatures = compute_minhash_signatures(hashes, np.full(400, size), 128)
    jaccard_estimates = (signatures[:200] == signatures[200:]).mean(axis=1)
    assert signatures.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.6, abs=0.012)
    assert jaccard_estimates.std() <= 1.15 * (0.6 * 0.4 / 128) ** 0.5


def test_components_match_brute_force_with_small_tiles(spark):
    rng = random.Random(6)
    template = prose(rng, 1, 150)
    shared_prefix = prose(rng, 1, 100)
    long_text = prose(rng, 1, 30_000)
    edit_chain = [prose(rng, 1, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"w{n}" for n in range(104)]
    texts = [apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(120)]
    texts += (
        [f"{shared_prefix} {prose(rng, 1, 25)}" for _ in range(40)]
        + edit_chain
        + [long_text, apply_random_edits(rng, long_text, 20)]
    )
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 9, "x " * 50, "x x x x"]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows = [*texts_by_id.items(), (None, template), next(iter(texts_by_id.items()))]

    result_df = find_near_duplicates(
        documents(spark, rows, clashing=True), ShingleSimilarity(0.85), block_members=8
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(texts_by_id, 85)


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, queries.near_duplicate_documents(spark, small_dir).collect())
    ) == brute_force(texts, 85)

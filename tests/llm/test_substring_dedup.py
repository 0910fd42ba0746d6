from __future__ import annotations

import hashlib
import random
import re

import pytest

from rallylake.llm import queries
from rallylake.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import documents, apply_random_edits, prose
from tests.support import force_shuffle_partitions, settings


def brute_force(texts: dict, length: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
        )
    return result


def edge_case_texts(length: int) -> dict:
    rng = random.Random(length)
    base = prose(rng)
    long_text = prose(rng, lines=450)
    texts = [
        base,
        apply_random_edits(rng, base, 4),
        base,
        None,
        "",
        "short",
        "short",
        long_text,
        long_text[70_001:] + long_text[:70_001],
    ]
    texts += [
        f"<{base[100 : 100 + size]}>" for size in (length - 1, length, length + 1)
    ]
    texts += [
        "ab" * 200,
        "ba" * 90,
        "\0" * 80,
        "\0" * 81,
        "é€😀" * 30,
        "😁€😀" + "é€😀" * 10 + "è",
    ]
    texts += [
        prose(rng, 1) * 3,
        long_text[: length // 2],
        long_text[length // 2 : length],
    ]
    texts += ["".join(rng.choices("aab", k=300)) for _ in range(10)]
    texts += [prose(rng, 1, 8) + base[:90] + prose(rng, 1, 8) for _ in range(150)]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    return dict(zip(doc_ids, texts))


@pytest.mark.parametrize("length", [11, 50])
def test_substring_deduplication_matches_brute_force(spark, length):
    texts = edge_case_texts(length)
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        (None, texts[first_id]),
        (first_id, texts[first_id]),
        (first_id, ""),
    ]
    with force_shuffle_partitions(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        result = remove_duplicate_substrings(
            documents(spark, rows, clashing=True), length
        ).collect()
    assert len(result) == len(texts)
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    }
    assert actual == brute_force(texts, length)


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        queries.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(texts, 50).items()
    ]
    assert (
        sorted(
            map(
                tuple,
                queries.repeated_passages(spark, medium_dir).drop("spans").collect(),
            )
        )
        == expected
    )

from __future__ import annotations

import hashlib
import random
import subprocess
import sys
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rallylake.llm import queries
from rallylake.llm.bpe import bytes_to_unicode
from rallylake.llm.plain_tokens import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    broadcast_with_code,
)
from rallylake.llm.token_alignment import TokenAligner
from rallylake.llm.word_memo import get_tokenizer_path
from tests.llm.corpora import edge_case_texts, documents, get_executed_plan, prose
from tests.support import assert_same_rows, collect_records

CHAR_TO_BYTE = {char: byte for byte, char in bytes_to_unicode().items()}


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.ENCODING_VOCABULARY))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.ALIGNED_VOCABULARY)
    )


@cache
def aligned_by_hand(text: str | None) -> tuple[list, list]:
    """Compute the expected alignment groups and links by mapping each byte of the full text to its tokens."""
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    a_ids = encoding.ids
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    )
    links = [
        (a_ids[a_index], b_ids[b_index])
        for a_index, b_index in set(zip(*byte_to_token))
    ]
    offsets = (accumulate(map(len, side), initial=0) for side in (a_bytes, b_bytes))
    a_index_at, b_index_at = (
        {offset: index for index, offset in enumerate(side)} for side in offsets
    )
    boundaries = sorted(a_index_at.keys() & b_index_at.keys())
    return [
        (a_ids[a_index_at[x] : a_index_at[y]], b_ids[b_index_at[x] : b_index_at[y]])
        for x, y in zip(boundaries, boundaries[1:])
    ], links


def brute_force(rows: list[tuple]) -> list[dict]:
    counts = Counter(pair for _, text in rows for pair in set(aligned_by_hand(text)[1]))
    max_counts = {
        a_id: count
        for (a_id, _), count in sorted(counts.items(), key=lambda item: item[1])
    }
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
            "n_best": sum(counts[pair] == max_counts[pair[0]] for pair in links),
            "count_sum": sum(counts[pair] for pair in links),
        }
        for doc_id, text in rows
        for groups, links in [aligned_by_hand(text)]
    ]


@pytest.fixture(scope="module")
def aligner(spark):
    a_tokenizer = ByteLevelTokenizer(get_tokenizer_path(queries.ENCODING_VOCABULARY))
    return TokenAligner(
        spark,
        a_tokenizer,
        SentencePieceTokenizer(get_tokenizer_path(queries.ALIGNED_VOCABULARY)),
    )


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 60, 0])
def test_scores_match_brute_force_for_any_broadcast_limit(
    spark, aligner, broadcast_pairs
):
    rng = random.Random(5)
    texts = [
        *edge_case_texts(),
        *(prose(rng) for _ in range(40)),
        None,
        " ",
        "f(x);\r\n}\r\n",
        "a▁b",
        "<s> </s>",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]

    aligned_df = aligner.align(
        documents(spark, rows, clashing=True), groups_as_text=True
    )
    scored_df = aligner.score_links(
        aligned_df.selectExpr("*", "'stale' AS n_best"), broadcast_pairs
    )
    assert_same_rows(collect_records(scored_df), brute_force(rows))


def test_groups_are_minimal_token_spans_with_equal_bytes(spark, aligner):
    texts = ["Tokenization of 2024 rallies 😀", None, "a▁b", "", "unbelievably\n\nso"]
    aligned_df = aligner.align(documents(spark, list(enumerate(texts))))
    assert "Exchange" not in get_executed_plan(aligned_df)
    groups = {row.doc_id: list(map(tuple, row.groups)) for row in aligned_df.collect()}
    assert groups == {
        doc_id: aligned_by_hand(text)[0] for doc_id, text in enumerate(texts)
    }
    assert groups[0] and not groups[1] and not groups[2] and not groups[3]


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark, aligner):
    a_tokenizer, b_tokenizer = libraries()
    (a_id,), b_ids = a_tokenizer.encode(" 12").ids, b_tokenizer.encode("12")
    counts_df = aligner.count_links(
        aligner.align(documents(spark, [(1, "12 12 12"), (2, "12")]))
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (a_id, b_id, 2, True) for b_id in b_ids
    )


def test_invalid_utf8_produces_no_tokens(spark, aligner):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'6120FFFE2062' AS string) AS text"
    )
    assert aligner.align(invalid_df).select("n_a", "n_b", "groups").first() == (
        0,
        0,
        [],
    )


def test_non_byte_level_tokenizer_raises():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(get_tokenizer_path(queries.PACKING_VOCABULARY))


def test_broadcast_tokenizer_works_without_package_installed(spark, tmp_path):
    broadcast = broadcast_with_code(
        spark, ByteLevelTokenizer(get_tokenizer_path(queries.ENCODING_VOCABULARY))
    )
    script = "import pickle, sys; print(*pickle.load(open(sys.argv[1], 'rb')).encode_words([' the']))"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script, broadcast._path],
        cwd=tmp_path,
        capture_output=True,
    )
    assert worker.stdout == b"[262]\n", worker.stderr


def test_tokenizer_alignment_query_matches_brute_force(spark, small_dir):
    expected = brute_force(
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(
        collect_records(queries.tokenizer_alignment(spark, small_dir)), expected
    )

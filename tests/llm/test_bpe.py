from __future__ import annotations

import hashlib

import pytest
from tokenizers import Tokenizer

from rallylake.llm import queries
from rallylake.llm.bpe import BytePairCodec, merge_symbols
from rallylake.llm.word_memo import get_tokenizer_path
from rallylake.sources.scratch import create_literal_df
from tests.llm.corpora import edge_case_texts, documents


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.ENCODING_VOCABULARY)


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert merge_symbols([], ranks, merged_ids) == []


def test_encoding_matches_reference_tokenizer_and_round_trips(spark, path):
    reference_tokenizer = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    rows = [*enumerate(edge_case_texts()), (None, None), (None, None)]
    encoded_df = documents(spark, rows, clashing=True).withColumn(
        "ids", codec.encode("text")
    )
    result = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(result) == len(rows)
    for text, ids, decoded in result:
        assert (
            ids == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark, path):
    reference_tokenizer = Tokenizer.from_file(path)
    partial_char_ids = reference_tokenizer.encode("😀").ids[:1]
    df = create_literal_df(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (partial_char_ids,)],
        "ids array<int>",
    )
    decoded = [
        text
        for (text,) in df.select(BytePairCodec(spark, path).decode("ids")).collect()
    ]
    assert decoded == ["", "", "ab", reference_tokenizer.decode(partial_char_ids)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, get_tokenizer_path(queries.PACKING_VOCABULARY))


def test_round_trip_query_hashes_ids_and_text(spark, small_dir, path):
    reference_tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in (
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, small_dir).collect())
    ) == sorted(expected)

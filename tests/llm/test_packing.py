from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rallylake.llm import queries
from rallylake.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    lower_bound,
    pack_pieces,
    tokenize_into_pieces,
)
from rallylake.llm.word_memo import get_tokenizer_path
from rallylake.sources.scratch import create_literal_df
from tests.llm.corpora import edge_case_texts, documents


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*loads, first)]
    )


def group_by_sequence(pieces, capacity: int) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([7, 5, 4, 2, 1, 1], 10) == (
        [0, 1, 1, 0, 0, 1],
        [0, 0, 5, 7, 9, 9],
    )


def test_single_partition_matches_best_fit_decreasing(spark):
    rng, loads = random.Random(10), []
    lengths = [
        rng.choice([100, rng.randint(1, 100), rng.randint(20, 40)]) for _ in range(800)
    ]
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in loads if load + length <= 100), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)

    pieces = pack_pieces(
        create_literal_df(spark, [(length,) for length in lengths], "length long"), 100
    ).pieces.collect()
    assert sorted(
        sum(piece.length for piece in seq)
        for seq in group_by_sequence(pieces, 100).values()
    ) == sorted(loads)


def test_lower_bound_is_valid_and_tighter_than_total_length_bound():
    rng = random.Random(11)
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = lower_bound(np.array(lengths), capacity)
        assert (
            -(-sum(lengths) // capacity)
            <= bound
            <= optimal_bin_count(lengths, capacity)
        )
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(12)
    rows = [(rng.randint(1, 100), "extra", "old") for _ in range(3000)]
    df = create_literal_df(spark, rows, "length long, item string, offset string")
    packing = pack_pieces(df, capacity=100, pieces_per_partition=100)
    pieces = packing.pieces.collect()
    certificates = packing.certificates.collect()

    assert Counter((piece.length, piece.item) for piece in pieces) == Counter(
        row[:2] for row in rows
    )
    assert all(row.sequences >= row.lower_bound for row in certificates)
    assert max(row.exchange for row in certificates) >= 1
    assert len(group_by_sequence(pieces, 100)) < sum(
        row.sequences for row in certificates if row.exchange == 0
    )
    for partition, bound, gap in {
        (piece.partition, piece.lower_bound, piece.gap) for piece in pieces
    }:
        partition_pieces = [piece for piece in pieces if piece.partition == partition]
        assert (
            len(group_by_sequence(partition_pieces, 100)) - gap
            == bound
            == lower_bound(np.array([piece.length for piece in partition_pieces]), 100)
        )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_literal_df(spark, [(length,), (5,)], "length long"), capacity=100
        )


@pytest.mark.parametrize(
    "vocabulary", [queries.PACKING_VOCABULARY, queries.ENCODING_VOCABULARY]
)
def test_sequences_preserve_all_document_tokens(spark, vocabulary):
    texts = dict(enumerate([*edge_case_texts(), None, "a " * 63, "a " * 64]))
    docs_df = documents(
        spark, [*texts.items(), (None, "nameless"), (0, texts[0])], clashing=True
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_path(vocabulary), capacity=64),
        capacity=64,
    ).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert piece.start == 64 * piece.piece == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    assert restored == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }


def test_packed_pieces_query_is_within_one_sequence_of_lower_bound(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text in (
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, index, index * 2048, len(chunk), zlib.crc32(chunk))
            )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sorted(tuple(piece)[:5] for piece in pieces) == sorted(expected)
    assert (
        len(group_by_sequence(pieces, 2048))
        <= lower_bound(np.array([piece.length for piece in pieces]), 2048) + 1
    )

"""Byte-level BPE encoding and decoding as column functions."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rallylake.llm.batches import slice_by_bytes, to_binary_array, get_bytes_and_offsets
from rallylake.llm.word_memo import encode_by_words, create_worker_memo

_TEXT_BYTES_PER_STEP = 4 << 20
_TOMBSTONE = -1

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairCodec:
    """Encode and decode text with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    The file is read on the driver and broadcast once. Rows are processed independently, without a shuffle, so duplicate
    rows, extra columns and empty tables need no special handling. Null text is treated as empty, and special tokens map
    to their IDs. Encoding is ``O(n log n)`` in word length, even for very long words.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(_load_tokenizer_tables(path))
        self._memo = create_worker_memo(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs."""
        tables, memo = self._tables, self._memo
        return F.arrow_udf(
            lambda texts: _encode(texts, tables.value, memo.value), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text.

        Null arrays decode to an empty string, null or unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        tables = self._tables
        return F.arrow_udf(
            lambda id_lists: _decode_token_ids(id_lists, tables.value), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of ``ids`` and ``decoded``."""
        tables, memo = self._tables, self._memo

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = [
                _encode(texts[row_slice], tables.value, memo.value)
                for row_slice in slice_by_bytes(texts, _TEXT_BYTES_PER_STEP)
            ]
            decoded = [_decode_token_ids(id_lists, tables.value) for id_lists in ids]
            return pa.StructArray.from_arrays(
                [pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"]
            )

        return F.arrow_udf(encode_and_decode, "ids array<int>, decoded string")(text)


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in rank order, leftmost first. ``merged_ids[rank]`` is the symbol that a merge produces.

    The symbols form a doubly linked list, and a min-heap holds the rank and position of every mergeable pair. An entry
    whose pair has changed since it was pushed is stale and is skipped.
    """
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # A single trailing sentinel terminates both ends of the list, since index -1 wraps around to it.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    while heap:
        rank, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        symbols[pos] = symbol = merged_ids[rank]
        symbols[second_pos] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], symbol))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((symbol, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to the character that represents it in a byte-level vocabulary."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
        byte: chr(code) for code, byte in enumerate(non_printable, 256)
    }


def _load_tokenizer_tables(path: str) -> dict:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec, path)
    vocabulary = spec["model"]["vocab"]
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.__getitem__, token))
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    return {
        "letters": {char: vocabulary[char] for char in char_to_byte},
        "ranks": {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merge_pairs)
        },
        "merged": [vocabulary[left + right] for left, right in merge_pairs],
        "added": added_tokens,
        "spellings": pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
    }


def _check_supported(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not spec["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in spec["added_tokens"]
    )
    if (
        not is_plain_bpe
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_unsupported_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


def _encode(texts: pa.Array, tables: dict, memo: dict[bytes, bytes]) -> pa.Array:
    data, offsets = get_bytes_and_offsets(
        encode_by_words(texts, partial(_encode_words, tables=tables), memo)
    )
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


def _encode_words(words: list[bytes], tables: dict) -> Iterator[bytes]:
    from tokenizers.pre_tokenizers import ByteLevel

    char_to_id, ranks, merged_ids, added_tokens = (
        tables[name] for name in ("letters", "ranks", "merged", "added")
    )
    special_pattern = (
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    split_special = re.compile(f"({special_pattern})").split
    # Only pre-tokenization is delegated to ``tokenizers``, so that both implementations use the same Unicode tables.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for word in words:
        ids = []
        for part in split_special(word.decode(errors="replace")):
            if part in added_tokens:
                ids.append(added_tokens[part])
                continue
            for piece, _ in pre_tokenize(part):
                ids += merge_symbols(
                    [char_to_id[char] for char in piece], ranks, merged_ids
                )
        yield struct.pack(f"<{len(ids)}I", *ids)


def _decode_token_ids(id_lists: pa.Array, tables: dict) -> pa.Array:
    id_to_bytes = tables["spellings"]
    ids = id_lists.flatten()
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(id_to_bytes)))
    data, token_offsets = get_bytes_and_offsets(
        id_to_bytes.take(pc.if_else(is_in_range, ids, None))
    )
    row_ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    texts = to_binary_array(data, token_offsets[np.append(0, row_ends)]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())

"""Encode text with any ``tokenizers`` tokenizer, skipping library calls wherever the token ids stay identical."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import SparkSession

from rallylake.llm.bpe import bytes_to_unicode
from rallylake.llm.word_memo import encode_by_words, create_worker_memo

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# A common normaliser sequence. On Latin-1 words it is equivalent to lowercasing.
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LATIN_1_BYTES = bytes([*b"\t\n\r", *range(0x20, 0x7F), *range(0x80, 0xC0), 0xC3])


def make_library_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that encodes non-null texts as little-endian 32-bit ids, adding no special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split_words = _splits_on_whitespace(tokenizer)
    pattern = _get_pretokenizer_pattern(json.loads(tokenizer.to_str()))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    memo = create_worker_memo(spark)

    def encode(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        default_encoder = partial(map, partial(_encode, broadcast_tokenizer.value))
        if not can_split_words:
            return pa.array(
                default_encoder(texts.cast(pa.binary()).to_pylist()), pa.binary()
            )
        fast_encoder = pattern and partial(
            _encode_pretokenized, broadcast_tokenizer.value, pattern, memo.value
        )
        return encode_by_words(texts, fast_encoder or default_encoder, memo.value)

    return encode


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return struct.pack(f"<{len(encoding)}I", *encoding.ids)


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether words can be encoded independently. They cannot if tokens span words or mark the start of a text."""
    words = [
        word.encode()
        for word in (
            "One",
            " of",
            " the",
            "  12",
            "\twords,",
            "\n\nÉtés.",
            "\r\nin",
            " a",
            "\n",
        )
    ]
    per_word_ids = b"".join(_encode(tokenizer, word) for word in words)
    return tokenizer.pre_tokenizer is not None and per_word_ids == _encode(
        tokenizer, b"".join(words)
    )


def _get_pretokenizer_pattern(spec: dict) -> str | None:
    """Return the split regex if preprocessing is just lowercasing, regex matching and byte-level mapping, else None."""
    match spec["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALISERS:
            return (
                None
                if any(token["normalized"] for token in spec["added_tokens"])
                else pattern
            )
    return None


def _encode_pretokenized(
    tokenizer: Tokenizer, pattern: str, memo: dict, words: list[bytes]
) -> Iterator[bytes]:
    """Pre-tokenize Latin-1 words and call the model directly, bypassing the normaliser, which costs three times as much."""
    import regex

    added_token_lead_bytes = {
        token.content.encode()[0]
        for token in tokenizer.get_added_tokens_decoder().values()
    }
    fast_path_bytes = bytes(
        byte for byte in _LATIN_1_BYTES if byte not in added_token_lead_bytes
    )
    pretokenize = regex.compile(pattern).findall
    tokenize = tokenizer.model.tokenize
    byte_to_char = bytes_to_unicode()

    def encode_piece(piece: str) -> bytes:
        piece_bytes = piece.encode()
        if (cached := memo.get(b" " + piece_bytes)) is not None:
            return cached
        ids = [
            token.id
            for token in tokenize(
                piece
                if piece.isascii()
                else "".join(map(byte_to_char.get, piece_bytes))
            )
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    for word in words:
        if word.translate(None, fast_path_bytes):
            yield _encode(tokenizer, word)
        else:
            text = word.decode(errors="replace").lower()
            yield b"".join(map(encode_piece, pretokenize(text)))

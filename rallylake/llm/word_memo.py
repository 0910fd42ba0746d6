"""Memoized tokenization, whose cost scales with the number of distinct words in a corpus."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rallylake.llm.batches import slice_by_bytes, to_binary_array, get_bytes_and_offsets

_TEXT_BYTES_PER_STEP = 4 << 20
_MAX_MEMO_WORDS = 1_000_000
_MAX_MEMO_WORD_LENGTH = 48

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def create_worker_memo(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict to use as a cache. Each Python worker fills its own copy and reuses it across tasks."""
    return spark.sparkContext.broadcast({})


def encode_by_words(
    texts: pa.Array,
    encode_words: Callable[[list[bytes]], Iterable[bytes]],
    memo: dict[bytes, bytes],
    only_at_spaces: bool = False,
) -> pa.Array:
    """Encode each text as a binary value of little-endian 32-bit token ids. A null text yields no tokens.

    Texts are split where ASCII whitespace follows a non-whitespace character, and ``encode_words`` only receives words
    missing from the bounded ``memo`` cache. The result is exact if the tokenizer always splits at those boundaries.
    Set ``only_at_spaces`` for tokenizers that may merge a word with a newline or tab.
    """
    texts = texts.fill_null("")
    slices = slice_by_bytes(texts, _TEXT_BYTES_PER_STEP)
    chunks = [
        _encode_chunk(texts[rows], encode_words, memo, only_at_spaces)
        for rows in slices
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _encode_chunk(
    texts: pa.Array, encode_words, memo: dict[bytes, bytes], only_at_spaces: bool
) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = _find_word_boundaries(data, offsets, only_at_spaces)
    words = to_binary_array(data, boundaries).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    encoded = np.fromiter(map(memo.get, distinct), object, len(distinct))
    misses = np.flatnonzero(np.equal(encoded, None))
    encoded[misses] = np.fromiter(
        encode_words(distinct[misses].tolist()), object, len(misses)
    )
    cacheable = (
        entry
        for entry in zip(distinct[misses], encoded[misses])
        if len(entry[0]) <= _MAX_MEMO_WORD_LENGTH
    )
    memo.update(islice(cacheable, _MAX_MEMO_WORDS - len(memo)))

    ids, word_offsets = get_bytes_and_offsets(
        pa.array(encoded, pa.binary()).take(words.indices)
    )
    return to_binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, only_at_spaces: bool
) -> np.ndarray:
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    ends = (
        np.flatnonzero(
            (data == 0x20 if only_at_spaces else is_whitespace)[1:]
            & ~is_whitespace[:-1]
        )
        + 1
    )
    non_ascii_ends = ends[data[ends - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[ends] = True
    is_boundary[
        non_ascii_ends[np.isin(data[non_ascii_ends - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

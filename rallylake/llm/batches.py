"""NumPy helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Split rows into slices of at most ``max_bytes`` bytes, not counting each slice's first value."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(cumulative_bytes // max_bytes).tolist(), len(values)]
        )
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches. Groups are buffered in memory and must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(*(combined[key].to_numpy() for key in keys))[
            -1
        ]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def matrix_rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def pack_by_shard(lanes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns into one row of binary values per shard (``lane``), which shuffles far faster than separate rows."""
    order = np.argsort(
        lanes.astype(np.min_scalar_type(lanes.max(initial=0))), kind="stable"
    )
    lanes = lanes[order]
    starts = find_run_starts(lanes)
    offsets = np.append(starts, len(lanes))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"lane": lanes[starts].astype(np.int64), **packed})


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(dtype)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with SplitMix64. Each seed gives an independent hash function."""
    hashes = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_strings(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(
        values.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: ``ids`` index ``vocabulary``, and ``counts`` gives the words per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), counts
    )

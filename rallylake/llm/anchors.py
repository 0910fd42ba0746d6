"""A lossless prefilter for the suffix sort that finds the spans of a corpus that may contain duplicates.

The *anchor* (minimizer) of a window is its minimum-hash substring of about two thirds the window length. Equal windows
have equal anchors, so a window whose anchor appears in no other document cannot be a duplicate. Adjacent windows
usually share an anchor, giving about one entry per ten bytes (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rallylake.llm.batches import (
    split_batches_by_bytes,
    sliding_uint64_view,
    splitmix64,
    pack_by_shard,
    get_bytes_and_offsets,
    find_run_starts,
    unpack_column,
)
from rallylake.llm.workspace import get_shuffle_partitions

_TEXT_BYTES_PER_SHARD = 4 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_WINDOWS_PER_STEP = 1 << 15
_ANCHORS_PER_SPAN = 64
_MAX_SPAN_LENGTH = 1 << 16

# An entry is a run of windows with the same anchor. ``windows`` is negative if the anchor is spread across shards.
_ENTRY_TYPES = {"key": np.int32, "id": np.int64, "start": np.int32, "windows": np.int16}
_ENTRY_SCHEMA = "lane long, key binary, id binary, start binary, windows binary"


def find_shared_spans(texts_df: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return byte ranges (``id``, ``start``, ``size``) covering every ``length``-byte window shared between documents.

    ``texts_df`` must have a unique bigint ``id`` and binary ``content``. A window in a ``confined`` span can only recur
    in confined spans with the same ``key``. Other spans tend to share a key when their content is similar.
    """
    num_shards = max(
        total_bytes // _TEXT_BYTES_PER_SHARD,
        get_shuffle_partitions(texts_df.sparkSession),
    )
    # An entry's shard depends on its batch, so sort to keep the batches deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("id")
    entries_df = sorted_df.mapInArrow(
        partial(_shard_anchors, length=length, lanes=num_shards), _ENTRY_SCHEMA
    )
    shared_df = entries_df.groupBy("lane").applyInArrow(
        lambda shard: _filter_shared_anchors(shard, num_shards),
        f"{_ENTRY_SCHEMA}, home binary",
    )
    return shared_df.groupBy("lane").applyInArrow(
        lambda shard: _merge_adjacent_runs(shard, length),
        "confined boolean, key long, id long, start int, size int",
    )


def _shard_anchors(
    batches: Iterator[pa.RecordBatch], length: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition anchor entries into ``lanes`` shards.

    An anchor shared by documents in the same batch sends only one representative to its hash shard. Its entries are
    salted by batch, so a very common passage (say, in a third of all documents) does not skew a single shard.
    """
    for batch in split_batches_by_bytes(batches, "content", _TEXT_BYTES_PER_BATCH):
        data, offsets = get_bytes_and_offsets(batch["content"])
        chunk_runs = [
            _find_anchor_runs(data, offsets, pos, length)
            for pos in range(0, len(data) - length + 1, _WINDOWS_PER_STEP)
        ]
        if not chunk_runs:
            continue
        hashes, rows, starts, window_counts = map(np.concatenate, zip(*chunk_runs))
        doc_ids = batch["id"].to_numpy()
        shared_indices = _find_cross_document_entries(hashes, rows)
        window_counts[shared_indices] *= -1
        representatives = shared_indices[find_run_starts(hashes[shared_indices])]
        shard_keys = hashes.copy()
        shard_keys[shared_indices] = splitmix64(
            hashes[shared_indices], seed=int(doc_ids[0])
        )
        shard_keys = np.concatenate([shard_keys, hashes[representatives]])
        output_indices = np.concatenate([np.arange(len(hashes)), representatives])
        columns = zip(
            _ENTRY_TYPES.items(), (hashes, doc_ids[rows], starts, window_counts)
        )
        yield pack_by_shard(
            (shard_keys >> np.uint64(32)) % np.uint64(lanes),
            **{
                name: values.astype(dtype)[output_indices]
                for (name, dtype), values in columns
            },
        )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, row, offset within the row and window count of each run of same-anchor windows in a chunk."""
    anchor_length = max(length * 2 // 3 // 8, 1) * 8
    words = sliding_uint64_view(
        data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1]
    ) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(words) - anchor_length + 8, np.uint64)
    for shift in range(0, anchor_length, 8):
        hashes += words[shift : shift + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)

    # Pack the position into the low bits so that the sliding minimum also yields the argmin.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = length - anchor_length + 1
    while num_covered < num_candidates:
        shift = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        num_covered += shift

    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    doc_offsets = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + len(minimizers) + length]
                )
            )
        ]
        - chunk_start
    )
    boundaries = np.concatenate([doc_offsets, doc_offsets - length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    starts = np.flatnonzero(is_run_start)
    window_counts = np.diff(starts, append=len(minimizers))
    rows = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
    within_doc = chunk_start + starts + length <= offsets[rows + 1]
    starts = starts[within_doc]
    rows = rows[within_doc]
    return (
        splitmix64(hashes[minimizers[starts].astype(np.uint32)]),
        rows,
        chunk_start + starts - offsets[rows],
        window_counts[within_doc],
    )


def _find_cross_document_entries(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices, sorted by key, of the entries whose key occurs in more than one document."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
        doc_ids, starts
    )
    return order[np.repeat(is_shared, np.diff(starts, append=len(keys)))]


def _filter_shared_anchors(shard: pa.Table, lanes: int) -> pa.Table:
    """Keep the entries of shared anchors and reshard them by document. ``home`` is the anchor's lowest document ID."""
    entries = {
        name: unpack_column(shard[name], dtype) for name, dtype in _ENTRY_TYPES.items()
    }
    shared_indices = _find_cross_document_entries(entries["key"], entries["id"])
    entries = {name: values[shared_indices] for name, values in entries.items()}
    starts = find_run_starts(entries["key"])
    group_sizes = np.diff(starts, append=len(shared_indices))
    min_doc_ids, min_window_counts = (
        np.repeat(np.minimum.reduceat(entries[name], starts), group_sizes)
        for name in ("id", "windows")
    )
    entries["windows"] = np.abs(entries["windows"]) * np.sign(min_window_counts)
    return pa.Table.from_batches(
        [
            pack_by_shard(
                splitmix64(entries["id"]) % np.uint64(lanes),
                **entries,
                home=min_doc_ids,
            )
        ]
    )


def _merge_adjacent_runs(shard: pa.Table, length: int) -> pa.Table:
    """Merge adjacent runs with the same ``home`` into spans.

    Frequent passages use content-defined chunking, so their copies are split at the same boundaries.
    """
    columns = [
        unpack_column(shard[name], dtype)
        for name, dtype in {**_ENTRY_TYPES, "home": np.int64}.items()
    ]
    order = np.lexsort([columns[2], columns[1]])
    keys, doc_ids, starts, window_counts, min_doc_ids = (
        values[order] for values in columns
    )
    is_confined = window_counts > 0
    window_counts = np.abs(window_counts)
    is_span_start = ~is_confined & (keys % _ANCHORS_PER_SPAN == 0)
    is_span_start[1:] |= starts[1:] != starts[:-1] + window_counts[:-1]
    is_span_start[
        find_run_starts(
            doc_ids, starts // _MAX_SPAN_LENGTH, is_confined, min_doc_ids * is_confined
        )
    ] = True
    span_starts = np.flatnonzero(is_span_start)
    return pa.table(
        {
            "confined": is_confined[span_starts],
            "key": np.where(
                is_confined[span_starts],
                min_doc_ids[span_starts],
                np.minimum.reduceat(keys, span_starts),
            ),
            "id": doc_ids[span_starts],
            "start": starts[span_starts],
            "size": np.add.reduceat(window_counts, span_starts, dtype=np.int32)
            + np.int32(length - 1),
        }
    )

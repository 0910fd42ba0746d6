"""Distributed prefix doubling to find fixed-length windows that also occur in an earlier document.

The text is split into *lanes*, chunks of a few hundred kilobytes, and a position is a lane and an offset. A position's
rank identifies the next ``width`` bytes; the initial rank is the next eight bytes themselves. Each round pairs the rank
with the one up to ``width`` bytes ahead, Spark sorts the pairs, and each run of equal pairs takes its first position as
its new rank. Unique positions are dropped, and iteration stops when none remain or the width reaches the window length.

Pairs are deduplicated per lane before the shuffle, so even the most frequent string has at most one row per lane in the
sort. Pairs that no other lane needs skip the shuffle, since their first position within the lane is already their rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rallylake.llm.batches import (
    split_batches_by_bytes,
    concat_ranges,
    sliding_uint64_view,
    splitmix64,
    pack_by_shard,
    get_bytes_and_offsets,
    matrix_rows_to_binary,
    find_run_starts,
    unpack_column,
)
from rallylake.llm.workspace import Workspace, get_shuffle_partitions

SEED_WIDTH = 8

_LANE_BYTES = 1 << 18
_OFFSET_BITS = 20
_LANES_PER_TASK_BITS = 20
_BATCHES_PER_REPLY = 50

# The layout columns list a lane's segments and flag those ``linked`` to other lanes. ``living`` counts the active
# positions. ``back`` holds, for each offset, the distance to the lane's first equal pair, or -1 if the position was
# dropped. The last four columns are the input to the sort.
_LAYOUT_COLUMNS = ("ids", "starts", "sizes", "linked")
_LANE_SCHEMA = "lane long, living long, " + ", ".join(
    f"{name} binary"
    for name in (*_LAYOUT_COLUMNS, "back", "left", "right", "position", "owner")
)


def find_duplicate_spans(
    work: Workspace, segments: DataFrame, length: int
) -> DataFrame:
    """Return the byte ranges (``id``, ``start``, ``end``) of windows that also occur in a document with a smaller id.

    ``segments`` is a table stored in ``work`` with ``id``, ``start``, binary ``content`` and a ``key`` that co-locates
    similar content in the same lanes. A ``confined`` segment is compared only with segments that share its key.
    The input table is released, and the returned ranges may overlap.
    """
    width = min(2 * SEED_WIDTH, length)
    sort_columns = ["confined", "key", "id", "start"]
    sorted_segments = segments.repartitionByRange(
        get_shuffle_partitions(work.spark), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    lanes = work.store(
        sorted_segments.mapInArrow(
            partial(_initialise_lanes, width=width, length=length), _LANE_SCHEMA
        ),
        "lanes",
    )
    work.release(segments)

    while width < length and not lanes.where("living > 0").isEmpty():
        ranks = work.store(_sort_and_rank(lanes, "position"), "ranks")
        offset = min(width, length - width)
        width += offset
        next_lanes = _cogroup_with_ranks(
            lanes,
            ranks,
            partial(_pair_ranks, offset=offset, last=width == length),
            _LANE_SCHEMA,
        )
        lanes, previous_lanes = work.store(next_lanes, "lanes"), lanes
        work.release(previous_lanes, ranks)

    owners = work.store(_sort_and_rank(lanes, "owner"), "owners")
    spans = _cogroup_with_ranks(
        lanes,
        owners,
        partial(_extract_duplicate_spans, length=length),
        "id long, start long, end long",
    )
    spans = work.store(spans, "spans")
    work.release(lanes, owners)
    return spans


def _sort_and_rank(lanes: DataFrame, label_column: str) -> DataFrame:
    """Sort the pairs of all lanes. Each pair found in multiple lanes gets its minimum ``label_column`` as ``rank``."""
    columns = list(dict.fromkeys(["left", "right", "position", label_column]))

    def explode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "left", _LANE_BYTES):
            yield pa.record_batch(
                {name: unpack_column(batch[name]) for name in columns}
            )

    def rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry the first row of the last run into the next chunk, so memory use does not grow with run length.
        carryover: list[pa.RecordBatch] = []
        while chunk := list(islice(batches, _BATCHES_PER_REPLY)):
            pairs = pa.concat_batches([*carryover, *chunk])
            run_starts = find_run_starts(
                pairs["left"].to_numpy(), pairs["right"].to_numpy()
            )
            carryover = [pairs.take(run_starts[-1:])]
            run_lengths = np.diff(run_starts, append=len(pairs))
            ranks = np.repeat(pairs[label_column].to_numpy()[run_starts], run_lengths)
            is_shared = np.repeat(run_lengths > 1, run_lengths)
            lane, offset = np.divmod(
                pairs["position"].to_numpy()[is_shared], 1 << _OFFSET_BITS
            )
            yield pack_by_shard(
                lane, offset=offset.astype(np.int32), rank=ranks[is_shared]
            )

    pairs = lanes.select(columns).mapInArrow(
        explode_pairs, ", ".join(f"{name} long" for name in columns)
    )
    sorted_pairs = pairs.repartition("left", "right").sortWithinPartitions(
        "left", "right", label_column
    )
    return sorted_pairs.mapInArrow(rank_runs, "lane long, offset binary, rank binary")


def _cogroup_with_ranks(
    lanes: DataFrame, ranks: DataFrame, func, schema: str
) -> DataFrame:
    active_lanes = lanes.where("living > 0").select("lane", *_LAYOUT_COLUMNS, "back")
    return (
        active_lanes.groupBy("lane")
        .cogroup(ranks.groupBy("lane"))
        .applyInArrow(lambda state, updates: func(state, updates), schema)
    )


def _initialise_lanes(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    first_lane = TaskContext.get().partitionId() << _LANES_PER_TASK_BITS
    for lane, batch in enumerate(
        split_batches_by_bytes(batches, "content", _LANE_BYTES), first_lane
    ):
        data, segment_offsets = get_bytes_and_offsets(batch["content"])
        sizes = np.diff(segment_offsets)
        # Only a lane's first and last keys can span multiple lanes.
        keys = batch["key"].to_numpy()
        is_linked = (
            ~batch["confined"].to_numpy(zero_copy_only=False)
            | (keys == keys[0])
            | (keys == keys[-1])
        )
        layout = dict(
            zip(
                _LAYOUT_COLUMNS,
                np.array([batch["id"], batch["start"], sizes, is_linked], np.int64),
            )
        )
        active_offsets = np.repeat(
            segment_offsets[:-1], sizes - width + 1
        ) + concat_ranges(sizes - width + 1)
        ranks = sliding_uint64_view(data)
        yield _build_lane_row(
            lane,
            layout,
            active_offsets,
            ranks[active_offsets],
            ranks[active_offsets + width - SEED_WIDTH],
            width == length,
        )


def _pair_ranks(state: pa.Table, news: pa.Table, offset: int, last: bool) -> pa.Table:
    """Apply the rank updates in ``news``, drop unique positions, and pair the remaining ranks ``offset`` bytes apart."""
    lane = state["lane"][0].as_py()
    back_distances = unpack_column(state["back"], np.int32)
    duplicate_offsets = np.flatnonzero(back_distances > 0)
    first_offsets = duplicate_offsets - back_distances[duplicate_offsets]
    ranks = np.full(len(back_distances), -1, np.int64)
    ranks[first_offsets] = first_offsets + (lane << _OFFSET_BITS)
    ranks[unpack_column(news["offset"], np.int32)] = unpack_column(news["rank"])
    ranks[duplicate_offsets] = ranks[first_offsets]

    layout = {name: unpack_column(state[name]) for name in _LAYOUT_COLUMNS}
    is_continuation = ranks >= 0
    is_continuation[np.cumsum(layout["sizes"])[:-1]] = False
    active_offsets = np.flatnonzero((ranks[:-offset] >= 0) & is_continuation[offset:])
    return pa.Table.from_batches(
        [
            _build_lane_row(
                lane,
                layout,
                active_offsets,
                ranks[active_offsets],
                ranks[active_offsets + offset],
                last,
            )
        ]
    )


def _build_lane_row(
    lane: int,
    layout: dict[str, np.ndarray],
    active_offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    last: bool,
) -> pa.RecordBatch:
    """Deduplicate the pairs at ``active_offsets``. In the last round, also record each pair's smallest document id."""
    pair_codes, first_indexes = _factorise_pairs(left, right)
    first_offsets = active_offsets[first_indexes]
    back_distances = np.full(layout["sizes"].sum(), -1, np.int32)
    back_distances[active_offsets] = active_offsets - first_offsets[pair_codes]
    needs_shuffle = np.zeros(len(first_indexes), bool)
    needs_shuffle[
        pair_codes[np.repeat(layout["linked"] > 0, layout["sizes"])[active_offsets]]
    ] = True
    min_doc_ids = np.full(len(first_indexes), np.iinfo(np.int64).max)
    if last:
        np.minimum.at(
            min_doc_ids,
            pair_codes,
            np.repeat(layout["ids"], layout["sizes"])[active_offsets],
        )
    arrays = {
        **layout,
        "back": back_distances,
        "left": left[first_indexes[needs_shuffle]],
        "right": right[first_indexes[needs_shuffle]],
        "position": first_offsets[needs_shuffle] + (lane << _OFFSET_BITS),
        "owner": min_doc_ids[needs_shuffle & last],
    }
    packed = {
        name: matrix_rows_to_binary(values[np.newaxis])
        for name, values in arrays.items()
    }
    return pa.record_batch({"lane": [lane], "living": [len(active_offsets)], **packed})


def _factorise_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's integer code and each code's first index. Group by hash, reseeding on a collision."""
    for seed in count():
        pair_codes = pd.factorize(splitmix64(left, seed) + right.view(np.uint64))[0]
        first_indexes = find_run_starts(np.maximum.accumulate(pair_codes))
        if np.array_equal(left[first_indexes][pair_codes], left):
            return pair_codes, first_indexes


def _extract_duplicate_spans(state: pa.Table, news: pa.Table, length: int) -> pa.Table:
    ids, starts, sizes, _ = (unpack_column(state[name]) for name in _LAYOUT_COLUMNS)
    back_distances = unpack_column(state["back"], np.int32)
    active_offsets = np.flatnonzero(back_distances >= 0)
    first_offsets = active_offsets - back_distances[active_offsets]
    min_doc_ids = np.repeat(ids, sizes)
    doc_ids = min_doc_ids[active_offsets]
    min_doc_ids[unpack_column(news["offset"], np.int32)] = unpack_column(news["rank"])
    np.minimum.at(min_doc_ids, first_offsets, doc_ids)

    duplicate_offsets = active_offsets[min_doc_ids[first_offsets] < doc_ids]
    run_starts = find_run_starts(duplicate_offsets - np.arange(len(duplicate_offsets)))
    segment_offsets = np.cumsum(sizes) - sizes
    segment_indexes = (
        np.searchsorted(segment_offsets, duplicate_offsets[run_starts], side="right")
        - 1
    )
    span_starts = (
        starts[segment_indexes]
        + duplicate_offsets[run_starts]
        - segment_offsets[segment_indexes]
    )
    return pa.table(
        {
            "id": ids[segment_indexes],
            "start": span_starts,
            "end": span_starts
            + np.diff(run_starts, append=len(duplicate_offsets))
            + length
            - 1,
        }
    )

"""Vectorized edit distances for batches of text pairs.

Each column of the DP matrix is stored as bit vectors of positive and negative deltas (Myers, "A Fast Bit-Vector
Algorithm for Approximate String Matching Based on Dynamic Programming", 1999). Each 64-row block of each pair is one
*lane* of an array. A lane needs the carry from the lane above, so it lags by one column and all lanes advance together
as a wavefront.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rallylake.llm.batches import concat_ranges, find_run_starts

LANES_PER_BATCH = 4096

# Characters are looked up seven bits at a time to keep the lookup tables small for any alphabet.
_DIGIT_BITS = 7
_ALL_ONES = ~np.uint64(0)


def batch_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Group indices into batches of up to about :data:`LANES_PER_BATCH` lanes, with lengths within a factor of two."""
    order = np.argsort(lengths)
    cumulative_lanes = np.cumsum(lengths[order] // 64 + 1)
    return np.split(
        order,
        find_run_starts(
            np.frexp(lengths[order])[1], cumulative_lanes // LANES_PER_BATCH
        )[1:],
    )


def edit_distances(left_texts: Sequence[str], right_texts: Sequence[str]) -> np.ndarray:
    """Return the Levenshtein distance of each pair, in code points. Every pair takes as many steps as the longest."""
    left_lengths, right_lengths = (
        np.fromiter(map(len, texts), np.int64, len(texts))
        for texts in (left_texts, right_texts)
    )
    if not left_lengths.any() or not right_lengths.any():
        return left_lengths + right_lengths
    left_chars, right_chars = np.split(
        _dense_encode_chars("".join([*left_texts, *right_texts])), [left_lengths.sum()]
    )
    lanes_per_pair = np.maximum((left_lengths + 63) // 64, 1)
    lane_depths = concat_ranges(lanes_per_pair)
    rows_per_lane = np.minimum(
        np.repeat(left_lengths, lanes_per_pair) - 64 * lane_depths, 64
    )
    match_masks = _MatchMasks(left_chars, rows_per_lane, right_chars)

    start_positions = (
        np.repeat(np.cumsum(right_lengths) - right_lengths, lanes_per_pair)
        - lane_depths
    )
    end_steps = np.repeat(right_lengths, lanes_per_pair) + lane_depths
    lanes_by_end_step = np.split(
        np.argsort(end_steps), np.cumsum(np.bincount(end_steps))[:-1]
    )
    is_top_lane = (lane_depths == 0).astype(np.uint64)
    is_lower_lane = (lane_depths > 0).astype(np.uint64)
    # Myers' notation: pv/mv are the +1/-1 vertical deltas, and ph/mh are the horizontal ones.
    pv = np.full(len(lane_depths), _ALL_ONES)
    ph_carry = is_top_lane.copy()
    mv, mh_carry, final_pv, final_mv = np.zeros((4, len(lane_depths)), np.uint64)
    max_depth = lane_depths.max()
    for step, finished_lanes in enumerate(lanes_by_end_step):
        final_pv[finished_lanes], final_mv[finished_lanes] = (
            pv[finished_lanes],
            mv[finished_lanes],
        )
        eq = match_masks.at(start_positions + step)
        if step < max_depth:
            # With no matches and no carry, lanes that have not started yet keep their initial state.
            eq[lane_depths > step] = 0
        xv = eq | mv
        eq |= mh_carry
        xh = ((eq & pv) + pv) ^ pv | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        ph_shifted = ph << 1 | ph_carry
        mh_shifted = mh << 1 | mh_carry
        pv = mh_shifted | ~(xv | ph_shifted)
        mv = ph_shifted & xv
        np.bitwise_or(ph[:-1] >> 63, is_top_lane[1:], out=ph_carry[1:])
        np.bitwise_and(mh[:-1] >> 63, is_lower_lane[1:], out=mh_carry[1:])

    row_mask = ~(_ALL_ONES << rows_per_lane.astype(np.uint64))
    lane_deltas = np.bitwise_count(final_pv & row_mask).astype(
        np.int64
    ) - np.bitwise_count(final_mv & row_mask)
    return right_lengths + np.add.reduceat(
        lane_deltas, np.cumsum(lanes_per_pair) - lanes_per_pair
    )


class _MatchMasks:
    """Per-lane bitmasks of the rows that match a given character of ``right_chars`` (Myers' ``Peq`` table)."""

    def __init__(
        self, left_chars: np.ndarray, rows_per_lane: np.ndarray, right_chars: np.ndarray
    ):
        max_code = int(max(left_chars.max(), right_chars.max()))
        width = min(max_code + 1, 1 << _DIGIT_BITS)
        self._starts = np.arange(len(rows_per_lane)) * width
        starts = np.repeat(self._starts, rows_per_lane)
        row_bits = np.uint64(1) << concat_ranges(rows_per_lane).view(np.uint64)
        self._digits = []
        for shift in range(0, max_code.bit_length(), _DIGIT_BITS):
            left_digits, right_digits = (
                chars >> shift & (1 << _DIGIT_BITS) - 1
                for chars in (left_chars, right_chars)
            )
            table = np.zeros(len(rows_per_lane) * width, np.uint64)
            np.add.at(table, starts + left_digits, row_bits)
            self._digits.append((table, right_digits.astype(np.uint8)))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return each lane's match mask at its position. The mask is undefined for positions outside the lane's text."""
        eq = _ALL_ONES
        for table, right_digits in self._digits:
            eq = eq & table.take(
                self._starts + right_digits.take(positions, mode="clip")
            )
        return eq


def _dense_encode_chars(text: str) -> np.ndarray:
    """Map the text's code points to consecutive integer codes starting at 1."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    return np.cumsum(np.bincount(code_points) > 0, dtype=np.int32).take(code_points)

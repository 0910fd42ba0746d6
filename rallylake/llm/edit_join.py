"""Edit similarity self-join: find edges that connect all similar texts, regardless of where the edits occur.

The longer text of a pair is split into non-overlapping q-grams. An edit changes at most one, so by the pigeonhole
principle all but k of them occur in the shorter text after k edits. With the two texts centre-aligned, a q-gram shifts
by at most k / 2 positions. Only pairs that fail these count and position filters, or the length filter, are pruned.

Q-gram counting is bit-parallel, 64 pairs per machine word, but still quadratic in the number of similar-length texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import sliding_uint64_view
from rallylake.llm.workspace import Workspace, get_shuffle_partitions
from rallylake.sources.scratch import create_literal_df

BLOCK_CHARACTERS = 8 << 20

_ROW_CHARACTERS = 64
_INDEXED_CHARACTERS = 1 << 20
_WORDS_PER_STEP = 1 << 13
_QGRAMS_PER_STEP = 1 << 19
_EDGES_SCHEMA = "a long, b long"


def find_edit_similarity_edges(
    work: Workspace,
    texts_df: DataFrame,
    threshold: Fraction,
    is_similar: Callable[[str, str], bool],
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``node`` of every ``text`` to the nodes of all similar texts.

    ``is_similar`` must imply an edit similarity of at least ``threshold``. Texts already known to be connected may
    share a node, in which case they are not compared. Texts are partitioned by length into blocks of bounded size.
    Each iteration pairs every block with the one at a fixed offset, so it shuffles a text at most twice.
    """
    texts_df = work.store(
        texts_df.select("node", "text", F.length("text").alias("length")), "texts"
    )
    histogram = sorted(texts_df.groupBy("length").count().collect())
    if not histogram:
        return create_literal_df(work.spark, [], _EDGES_SCHEMA)

    lengths, counts = np.array(histogram, np.int64).T
    sizes = (lengths + _ROW_CHARACTERS) * counts
    starts = np.cumsum(sizes) - sizes
    block_size = min(
        block_characters, int(sizes.sum()) // get_shuffle_partitions(work.spark) + 1
    )
    first_block = starts // block_size
    last_block = (starts + sizes - 1) // block_size
    min_match_lengths = lengths - _max_edit_distances(lengths, threshold)
    min_match_block = first_block[np.searchsorted(lengths, min_match_lengths)]
    max_match_block = last_block[
        np.searchsorted(min_match_lengths, lengths, "right") - 1
    ]
    block_plan = list(
        map(
            tuple,
            np.column_stack(
                [lengths, starts, sizes, min_match_block, max_match_block]
            ).tolist(),
        )
    )
    block_plan = create_literal_df(
        work.spark,
        block_plan,
        "length long, start long, size long, lowest long, highest long",
    )
    block_id = F.expr(f"(start + pmod(xxhash64(text), size)) DIV {block_size}")
    blocked_df = texts_df.join(F.broadcast(block_plan), "length").withColumn(
        "block", block_id
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if tile_batches := list(batches):
            yield from _find_edges_in_tile(
                pa.Table.from_batches(tile_batches), threshold, is_similar
            ).to_batches()

    edge_dfs = []
    for block_offset in range(int((last_block - min_match_block).max()) + 1):
        tiles_df = blocked_df.filter(f"block + {block_offset} <= highest").selectExpr(
            "block AS tile", "block", "node", "text"
        )
        if block_offset:
            longer_df = blocked_df.filter(f"block - {block_offset} >= lowest")
            tiles_df = tiles_df.union(
                longer_df.selectExpr(f"block - {block_offset}", "block", "node", "text")
            )
        tiles_df = tiles_df.selectExpr(
            "tile",
            "node",
            "text",
            "block = tile AS shorter",
            f"block = tile + {block_offset} AS longer",
        )
        tiles_df = tiles_df.repartitionById(
            int(last_block[-1]) + 1, F.col("tile").cast("int")
        )
        edge_dfs.append(
            work.store(
                tiles_df.mapInArrow(find_partition_edges, _EDGES_SCHEMA), "links"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _max_edit_distances(lengths: np.ndarray, threshold: Fraction) -> np.ndarray:
    max_edit_ratio = 1 - threshold
    return (
        lengths.astype(object) * max_edit_ratio.numerator // max_edit_ratio.denominator
    ).astype(np.int64)


def _find_edges_in_tile(
    tile: pa.Table, threshold: Fraction, is_similar: Callable[[str, str], bool]
) -> pa.Table:
    """Return edges between the tile's similar ``longer`` and ``shorter`` texts, skipping already connected pairs."""
    texts = tile["text"].to_pylist()
    components = tile["node"].to_numpy().copy()
    longer_idx, shorter_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("longer", "shorter")
    )
    edges = []
    for left, right in generate_candidate_pairs(
        texts, longer_idx, shorter_idx, threshold
    ):
        is_disconnected = components[left] != components[right]
        for i, j in zip(
            left[is_disconnected].tolist(), right[is_disconnected].tolist()
        ):
            if components[i] != components[j] and is_similar(texts[i], texts[j]):
                edges.append((components[i], components[j]))
                components[components == components[i]] = components[j]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def generate_candidate_pairs(
    texts: list[str],
    longer_idx: np.ndarray,
    shorter_idx: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as arrays of indices into ``texts``.

    Includes every similar pair whose text from ``longer_idx`` is at least as long as its text from ``shorter_idx``.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    max_edits = _max_edit_distances(lengths, threshold)
    longer_idx, shorter_idx = (
        side[np.argsort(lengths[side], kind="stable")]
        for side in (longer_idx, shorter_idx)
    )
    long_lengths = lengths[longer_idx]
    min_match_lengths = (lengths - max_edits)[longer_idx]
    short_lengths = lengths[shorter_idx]

    # Characters are truncated to one byte, and adjacent texts act as padding. Both can only add false positives.
    padding = bytes(int(lengths.max(initial=0)) + 8)
    char_bytes = b"".join(
        [padding, *(text.encode("utf-32-le")[::4] for text in texts), padding]
    )
    qgrams = sliding_uint64_view(np.frombuffer(char_bytes, np.uint8))
    starts = len(padding) + np.cumsum(lengths) - lengths

    end = 0
    while end < len(shorter_idx):
        begin, min_length = end, int(short_lengths[end])
        end = np.searchsorted(short_lengths, min_length * 9 // 8, "right")
        end = min(
            end, begin + _INDEXED_CHARACTERS // (min_length + _ROW_CHARACTERS) + 1
        )
        indexed = shorter_idx[begin:end]
        probe_end = np.searchsorted(min_match_lengths, short_lengths[end - 1], "right")
        probes = longer_idx[np.searchsorted(long_lengths, min_length) : probe_end]
        if not len(probes) or len(np.union1d(probes, indexed)) == 1:
            continue

        width = max(int(lengths[probes[-1]]), 1)
        qgram_length = _choose_qgram_length(min_length, threshold)
        windows = sliding_window_view(qgrams, width)
        left_pads = (width - lengths) // 2
        index = _QGramIndex(
            windows[(starts - left_pads)[indexed]],
            qgram_length,
            int(max_edits[probes[-1]]) // 2 + 1,
        )
        columns = np.arange(0, width, qgram_length)
        chunk_size = max(
            1, min(_WORDS_PER_STEP // index.words, _QGRAMS_PER_STEP // len(columns))
        )
        for chunk in np.split(probes, range(chunk_size, len(probes), chunk_size)):
            offsets = columns - left_pads[chunk, np.newaxis]
            in_bounds = (offsets >= 0) & (
                offsets + qgram_length <= lengths[chunk, np.newaxis]
            )
            match_bitmaps = index.holders(
                windows[starts[chunk] - left_pads[chunk], ::qgram_length],
                columns,
                in_bounds,
            )
            left, right = _find_set_bits(
                _bits_meeting_min_count(
                    match_bitmaps, in_bounds.sum(axis=1) - max_edits[chunk]
                ),
                len(indexed),
            )
            left, right = chunk[left], indexed[right]
            is_candidate = (
                (left != right)
                & (lengths[left] >= lengths[right])
                & (lengths[left] - max_edits[left] <= lengths[right])
            )
            yield left[is_candidate], right[is_candidate]


def _choose_qgram_length(length: int, threshold: Fraction) -> int:
    """Choose q, which only affects speed. Short q-grams tolerate more edits; long ones match less often by chance."""
    max_q = 8 if threshold == 1 else min(8, int(Fraction(3, 4) / (1 - threshold)))
    return max(1, max_q - sum(length < bound for bound in (24, 72, 200)))


class _QGramIndex:
    """Bitmap index from a column zone and q-gram hash to the texts with that hash within ``max_shift`` of the zone."""

    def __init__(self, qgrams: np.ndarray, piece: int, max_shift: int):
        num_texts, width = qgrams.shape
        self.piece = piece
        self.zone = max(max_shift, piece)
        self.words = -(-num_texts // 64)
        self.bits = min(((self.zone + 2 * max_shift) * 48).bit_length(), 18)
        num_zones = -(-width // self.zone)
        # The last row is an all-zero sentinel for q-grams that fall outside their text.
        self.table = np.zeros(((num_zones << self.bits) + 1, self.words), np.uint64)
        bit_positions = (
            self._hashes(qgrams) * (self.words * 64)
            + np.arange(num_texts)[:, np.newaxis]
        )
        for zone in range(num_zones):
            is_present = np.zeros(self.words * 64 << self.bits, bool)
            is_present[
                bit_positions[
                    :,
                    max(zone * self.zone - max_shift, 0) : (zone + 1) * self.zone
                    + max_shift,
                ]
            ] = True
            packed = np.packbits(is_present).view(np.uint64).reshape(-1, self.words)
            self.table[zone << self.bits : (zone + 1) << self.bits] = packed

    def holders(
        self, qgrams: np.ndarray, columns: np.ndarray, in_bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each column, the bitmaps of the indexed texts that match each row's q-gram."""
        keys = np.where(
            in_bounds,
            self._hashes(qgrams) + (columns // self.zone << self.bits),
            len(self.table) - 1,
        )
        return (self.table.take(column_keys, axis=0) for column_keys in keys.T.copy())

    def _hashes(self, qgrams: np.ndarray) -> np.ndarray:
        truncated = qgrams & np.uint64(256**self.piece - 1)
        return (
            truncated * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        ).view(np.int64)


def _bits_meeting_min_count(
    matrices: Iterable[np.ndarray], min_counts: np.ndarray
) -> np.ndarray:
    """Return the bits set in at least ``min_counts[row]`` matrices. Sums in place, overwriting the input matrices."""
    bit_planes: dict[int, list[np.ndarray]] = defaultdict(list)

    def carry_save_add(bits: np.ndarray, level: int) -> None:
        while len(bit_planes[level]) == 2:
            a, b = bit_planes[level]
            carry = a & b
            a ^= b
            carry |= np.bitwise_and(a, bits, out=b)
            a ^= bits
            bit_planes[level], bits, level = [a], carry, level + 1
        bit_planes[level].append(bits)

    for bits in matrices:
        carry_save_add(bits, 0)
    min_counts, meets_min, level = (
        np.maximum(min_counts, 0)[:, np.newaxis],
        ~np.uint64(0),
        0,
    )
    while bit_planes[level]:
        if len(bit_planes[level]) == 2:
            carry_save_add(np.zeros_like(bit_planes[level][0]), level)
        plane = bit_planes[level][0]
        meets_min, level = (
            np.where(min_counts >> level & 1, meets_min & plane, meets_min | plane),
            level + 1,
        )
    return meets_min


def _find_set_bits(
    matrix: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    bits = np.unpackbits(matrix[nonzero_rows].view(np.uint8), axis=1, count=num_columns)
    row_idx, column_idx = np.divmod(np.flatnonzero(bits.view(bool)), num_columns)
    return nonzero_rows[row_idx], column_idx

"""Pack documents into training sequences using best-fit decreasing, with an optimality certificate per partition."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    split_batches_by_bytes,
    concat_ranges,
    to_binary_array,
    get_bytes_and_offsets,
)
from rallylake.llm.library_tokens import make_library_encoder
from rallylake.llm.workspace import join_texts, deduplicate_by_id, workspace
from rallylake.operators.joins import union_all

_TEXT_BYTES_PER_BATCH = 4 << 20
_SEQUENCE_BITS = 24
_ROUNDING_FUNCTIONS = 20

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, room long, "
    "partition long, sequences long, full_sequences long, lower_bound long"
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "lower_bound", "gap")


@dataclass(frozen=True)
class PackingResult:
    """``pieces`` holds the input rows plus ``sequence_id``, ``offset`` and the certificate for their ``partition``.

    Any packing of a partition needs at least ``lower_bound`` sequences, and ``gap`` is how many more this one uses.
    ``certificates`` holds each partition's ``sequences`` count and bound per ``exchange`` (0 is the initial packing).
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into ``capacity``-token pieces plus a remainder.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    encoded as little-endian uint32. ``tokenizer_path`` can point to any JSON file from the ``tokenizers`` library.

    A null or empty text yields one piece containing only ``eos_token_id``. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    encode = make_library_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield _split_into_pieces(
                batch["id"], encode(batch["text"]), capacity, eos_token_id
            )

    texts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, token_ids binary"
    return (
        deduplicate_by_id(texts, "id", "text")
        .mapInArrow(tokenize, schema)
        .withColumnRenamed("id", id_column)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_partition: int = 16_384
) -> PackingResult:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length`` (1 to ``capacity``).

    Pieces are hash-partitioned to avoid skew by source or length. Each partition runs best-fit decreasing and computes
    a lower bound. Partitions that meet their bound are final. The others keep their full sequences, then shuffle and
    repack the rest, accepting the new packing only if it uses fewer sequences. This repeats until at most one partition
    has an optimality gap or an exchange brings no improvement. Every piece is assigned either way.

    Packing uses only ``length``. Other columns pass through, and any that share an output column's name are
    overwritten. Duplicate rows are separate pieces, and ties on length are broken by row order. A null or out-of-range
    length raises ``ValueError``.
    """
    with workspace(pieces.sparkSession) as ws:
        indexed = pieces.drop(*_PLACEMENT_COLUMNS).select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.monotonically_increasing_id().alias("item"),
        )
        items = ws.keep(indexed, "pieces")
        num_pending_pieces, num_valid = items.agg(
            F.count("*"), F.count_if(F.col("length").between(1, capacity))
        ).first()
        if num_valid < num_pending_pieces:
            raise ValueError(
                f"{num_pending_pieces - num_valid} pieces do not have a length of 1 to {capacity}."
            )

        needs_repack = F.expr("sequences > lower_bound AND room > 0")
        pending = items.selectExpr(
            "item", "length", "item AS sequence_id", "0L AS offset"
        )
        num_pending_sequences, first_partition, finalized, certificates = (
            num_pending_pieces,
            0,
            [],
            [],
        )
        for exchange in count():
            num_partitions = max(1, -(-num_pending_pieces // pieces_per_partition))
            partition = first_partition + F.pmod(
                F.xxhash64("sequence_id", F.lit(exchange)), F.lit(num_partitions)
            )
            partitioned = pending.select(
                "item", "length", "sequence_id", "offset", partition.alias("partition")
            )
            packed = partitioned.groupBy("partition").applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
            placements = ws.keep(packed, "placed")
            certificates.append(
                placements.selectExpr(
                    f"{exchange} AS exchange", "partition", "sequences", "lower_bound"
                )
            )
            first_partition += num_partitions

            is_sequence_start, partition_with_gap = F.col("offset") == 0, F.when(
                needs_repack, F.col("partition")
            )
            improved, has_multiple_gaps, num_pending_pieces, num_pending_sequences = (
                placements.agg(
                    F.count_if(is_sequence_start) < num_pending_sequences,
                    F.min(partition_with_gap) < F.max(partition_with_gap),
                    F.count_if(needs_repack),
                    F.count_if(needs_repack & is_sequence_start),
                ).first()
            )
            if not (has_multiple_gaps and (improved or exchange == 0)):
                finalized.append(
                    placements.withColumn("gap", F.expr("sequences - lower_bound"))
                )
                break
            # A partition with a gap retains only its full sequences, which are already optimally packed.
            bound = F.expr("if(sequences > lower_bound, full_sequences, lower_bound)")
            finalized.append(
                placements.filter(~needs_repack).withColumns(
                    {"lower_bound": bound, "gap": F.lit(0)}
                )
            )
            pending = placements.filter(needs_repack)

    final_placements = union_all(finalized).select("item", *_PLACEMENT_COLUMNS)
    packed = join_texts(items, final_placements, "item").select(
        "row.*", *_PLACEMENT_COLUMNS
    )
    return PackingResult(packed, union_all(certificates).distinct())


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``token_ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("pieces")
    token_ids_expr = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids"
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", token_ids_expr, "pieces.length AS lengths")
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in input order, to the fullest bin that fits it. Returns bin ids and offsets."""
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0
    num_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        # Bit r of ``free_space_mask`` is set while some bin has exactly r free slots.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions.

    A dual-feasible function maps lengths that fit in one bin to values that still fit, so the mapped total bounds the
    bin count. Each threshold function drops short pieces and rounds up the long pieces that could only share a bin with
    them. It is evaluated alone and composed with each rounding function (Fekete and Schepers, "New classes of fast
    lower bounds for bin packing problems", 2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    rounded_sizes = [
        np.where(
            sizes * (steps + 1) % capacity == 0,
            sizes * steps,
            sizes * (steps + 1) // capacity * capacity,
        )
        for steps in range(1, _ROUNDING_FUNCTIONS + 1)
    ]
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    num_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for values in (sizes, *rounded_sizes):
        prefix_sums = np.cumsum(values * counts)
        mid_range_sums = (
            prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        )
        bound = max(
            bound, int((num_rounded_up - (-mid_range_sums // values[capacity])).max())
        )
    return bound


def _repack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = table["length"].to_numpy()
    partition = table["partition"].to_numpy()
    bin_ids, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
    old_bin_ids = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    if old_bin_ids.max() <= bin_ids.max():
        bin_ids = old_bin_ids
        offsets = table["offset"].to_numpy()
    free_space = capacity - np.bincount(bin_ids, lengths).astype(np.int64)
    return pa.table(
        {
            "item": table["item"],
            "length": lengths,
            "sequence_id": (partition << _SEQUENCE_BITS) + bin_ids,
            "offset": offsets,
            "room": free_space[bin_ids],
            "partition": partition,
            "sequences": np.full(len(table), bin_ids.max() + 1),
            "full_sequences": np.full(len(table), np.count_nonzero(free_space == 0)),
            "lower_bound": np.full(len(table), lower_bound(lengths, capacity)),
        }
    )


def _split_into_pieces(
    ids: pa.Array, encoded: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(encoded)
    tokens = np.insert(data.view("<u4"), offsets[1:] // 4, eos_token_id)
    token_counts = np.diff(offsets) // 4 + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(ids)), piece_counts)
    piece_indices = concat_ranges(piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "token_ids": to_binary_array(tokens, np.append(0, np.cumsum(lengths))),
        }
    )

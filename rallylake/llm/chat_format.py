"""Encode conversations as token sequences with a loss mask, and decode such sequences.

A turn is formatted as ``<start>role\\ntext<end>\\n``. Roles and texts are escaped and tokenized separately, and the
markers are inserted as special token ids, so content cannot inject a turn boundary into the tokens or the decoded text.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallylake.llm.batches import (
    split_batches_by_bytes,
    concat_ranges,
    to_binary_array,
    get_bytes_and_offsets,
    find_run_starts,
)
from rallylake.llm.plain_tokens import (
    ByteLevelTokenizer,
    broadcast_with_code,
    concat_token_bytes,
)
from rallylake.llm.word_memo import encode_by_words, create_worker_memo
from rallylake.operators.ordering import SumBefore, with_window_measures
from rallylake.sources.scratch import materialize

PART_BYTES = 4 << 20

_TURN_BYTES = 32
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 20
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and loss mask settings.

    The loss mask covers the texts of ``trained_roles``, and their end markers if ``learn_end`` is set.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = True


class ControlStringEscaper:
    """Escapes control strings with a backslash after their first character: ``<|end|>`` becomes ``<\\|end|>``.

    A string that already looks escaped gets one more backslash, so escaping is always reversible. Texts that contain
    neither form are unchanged.
    """

    def __init__(self, controls: Iterable[str]):
        self.controls = sorted(set(controls))
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if not re.fullmatch(r"[^\\\s]{2,}", control) or first_chars & set(
                control[1:]
            ):
                raise ValueError(
                    f"The control string {control!r} is too short, or could overlap another."
                )

    def escape(self, texts: pa.Array) -> pa.Array:
        for control in self.controls:
            pattern = rf"({re.escape(control[0])})(\\*{re.escape(control[1:])})"
            texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2")
        return texts

    def unescape(self, texts: pa.Array) -> pa.Array:
        for control in reversed(self.controls):
            pattern = rf"({re.escape(control[0])})\\(\\*{re.escape(control[1:])})"
            texts = pc.replace_substring_regex(texts, pattern, r"\1\2")
        return texts

    def escape_line(self, texts: pa.Array) -> pa.Array:
        """Escape control strings and percent-encode newlines, which would otherwise terminate a role."""
        return self.escape(
            pc.replace_substring(pc.replace_substring(texts, "%", "%25"), "\n", "%0A")
        )

    def unescape_line(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring(
            pc.replace_substring(self.unescape(texts), "%0A", "\n"), "%25", "%"
        )


class ChatFormatter:
    """Formats chats with a byte-level tokenizer. A marker that is not already a special token gets the next free id."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: ByteLevelTokenizer,
        template: ChatTemplate = ChatTemplate(),
    ):
        codec = _TurnCodec(tokenizer, template)
        self.start_id = codec.start_id
        self.end_id = codec.end_id
        self._codec = broadcast_with_code(spark, codec)
        self._memo = create_worker_memo(spark)

    def format(
        self,
        turns: DataFrame,
        id_column: str = "conv_id",
        order_column: str = "turn",
        role_column: str = "role",
        text_column: str = "text",
        part_bytes: int = PART_BYTES,
    ) -> DataFrame:
        """Tokenize one row per turn into one row per conversation, with its id, ``input_ids`` and ``loss_mask``.

        A conversation larger than ``part_bytes`` is split at turn boundaries into several rows, which are assembled by
        different tasks. In that case ``part`` increases from 0 and ``whole`` is false. A single turn is never split.

        Null texts and roles are treated as empty strings. Turns with a null order sort last, and ties are broken by
        role and then text. Duplicate rows are kept as repeated turns, and rows with a null id form one conversation.
        Other columns are ignored, and empty input returns no rows. Invalid UTF-8 is replaced with U+FFFD.
        """
        role, text = (
            F.coalesce(F.make_valid_utf8(name), F.lit(""))
            for name in (role_column, text_column)
        )
        turns_df = turns.select(id_column, order_column, role, text).toDF(
            "id", "turn", "role", "text"
        )
        order_by = [F.asc_nulls_last("turn"), "role", "text"]
        is_first_turn = (
            F.row_number().over(Window.partitionBy("id", "part").orderBy(*order_by))
            == 1
        )
        ordered_df = (
            _split_into_parts(turns_df, order_by, part_bytes)
            .withColumn("opens", is_first_turn)
            .drop("turn")
        )
        schema = (
            f"{_key_schema(turns_df)}, input_ids array<int>, loss_mask array<boolean>"
        )
        assemble_fn = partial(_assemble_batches, codec=self._codec, memo=self._memo)
        return ordered_df.mapInArrow(assemble_fn, schema).withColumnRenamed(
            "id", id_column
        )

    def read_back(
        self, formatted_df: DataFrame, id_column: str = "conv_id"
    ) -> DataFrame:
        """Decode each formatted row using only its token ids and loss mask, without a shuffle.

        Returns the id, ``part`` and ``whole``, the ``formatted`` text, the ``turns`` with unescaped ``role`` and
        ``text``, and ``loss_text``, the unescaped text covered by the loss mask.
        """
        tokens_df = formatted_df.select(
            F.col(id_column).alias("id"), "part", "whole", "input_ids", "loss_mask"
        )
        decoded_schema = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
        decode_fn = partial(_decode_batches, codec=self._codec)
        return tokens_df.mapInArrow(
            decode_fn, f"{_key_schema(tokens_df)}, {decoded_schema}"
        ).withColumnRenamed("id", id_column)


def compute_conversation_digests(
    decoded_df: DataFrame, id_column: str = "conv_id"
) -> DataFrame:
    """Aggregate decoded rows to one row per conversation, for reconciling a formatted corpus with its source.

    Returns ``n_turns``, ``turns_sha256`` (over each turn's role and text, each followed by a newline), ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``. Unsplit conversations are hashed before the shuffle. SHA-256 digests cannot
    be merged, so the parts of a split conversation are streamed through a single hasher in order.
    """
    transcript = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    texts = {"turns": transcript, "loss": F.col("loss_text")}
    parts_df = decoded_df.select(
        F.col(id_column).alias("id"),
        "part",
        "whole",
        F.array(F.size("turns"), F.length("loss_text"), F.length("formatted")).alias(
            "sizes"
        ),
        *(
            F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text).alias(name)
            for name, text in texts.items()
        ),
    )
    schema = StructType.fromDDL(
        f"id {parts_df.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    ordered_df = parts_df.repartition("id").sortWithinPartitions("id", "part")
    merge_fn = partial(_merge_part_digests, schema=to_arrow_schema(schema))
    return ordered_df.mapInArrow(merge_fn, schema).withColumnRenamed("id", id_column)


class _TurnCodec:
    """Encodes turns to token ids according to a chat template, and decodes them."""

    def __init__(self, tokenizer: ByteLevelTokenizer, template: ChatTemplate):
        if template.start == template.end:
            raise ValueError("The markers that open and close a turn must differ.")
        new_markers = [
            marker
            for marker in (template.start, template.end)
            if marker not in tokenizer.special_ids
        ]
        special_ids = tokenizer.special_ids | {
            marker: len(tokenizer.spellings) + i for i, marker in enumerate(new_markers)
        }
        self.tokenizer = tokenizer
        self.template = template
        self.escaper = ControlStringEscaper(special_ids)
        self.start_id = special_ids[template.start]
        self.end_id = special_ids[template.end]
        ((self.newline_id,),) = tokenizer.encode_words(["\n"])
        self.spellings = pa.concat_arrays(
            [tokenizer.spellings, pa.array(new_markers, pa.binary())]
        )

    def assemble(
        self, roles: pa.Array, texts: pa.Array, memo: dict
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids and loss mask of all turns, and the ``len(roles) + 1`` turn offsets."""
        role_ids, role_sizes = self._encode(self.escaper.escape_line(roles), memo)
        text_ids, text_sizes = self._encode(self.escaper.escape(texts), memo)
        offsets = np.append(0, np.cumsum(role_sizes + text_sizes + 4))
        role_starts = offsets[:-1] + 1
        text_starts = role_starts + role_sizes + 1
        text_ends = text_starts + text_sizes

        ids = np.full(offsets[-1], self.newline_id, np.int32)
        ids[offsets[:-1]], ids[text_ends] = self.start_id, self.end_id
        (
            ids[_expand_ranges(role_starts, role_sizes)],
            ids[_expand_ranges(text_starts, text_sizes)],
        ) = (role_ids, text_ids)

        is_trained = pc.is_in(
            roles, pa.array(self.template.trained_roles, roles.type)
        ).to_numpy(zero_copy_only=False)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_starts[is_trained]] += 1
        mask_deltas[text_ends[is_trained] + self.template.learn_end] -= 1
        return ids, np.cumsum(mask_deltas, dtype=np.int8).view(bool), offsets

    def decode(self, sequences: pa.Array, masks: pa.Array) -> dict[str, pa.Array]:
        ids = sequences.flatten().to_numpy()
        mask = masks.flatten().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(pc.list_value_length(sequences).fill_null(0)))
        data, byte_offsets = get_bytes_and_offsets(self.spellings.take(ids))

        starts, ends, newlines = (
            np.flatnonzero(ids == token_id)
            for token_id in (self.start_id, self.end_id, self.newline_id)
        )
        role_ends = newlines[np.searchsorted(newlines, starts)]
        boundaries = np.column_stack(
            [starts + 1, role_ends, role_ends + 1, ends]
        ).ravel()
        segments = to_binary_array(
            data, byte_offsets[np.append(boundaries, len(ids))]
        ).view(pa.string())
        roles, texts = (
            segments.take(np.arange(first, len(boundaries), 4)) for first in (0, 2)
        )
        turns = [self.escaper.unescape_line(roles), self.escaper.unescape(texts)]
        turn_offsets = pa.array(np.searchsorted(starts, offsets), pa.int32())

        # Unescape each turn separately: the end of one text and the start of the next could form an escape sequence.
        loss_positions = np.flatnonzero(mask)
        loss_offsets = pa.array(
            np.searchsorted(loss_positions, np.append(starts, len(ids)))
        )
        loss_texts = concat_token_bytes(
            self.spellings.take(ids[loss_positions]), loss_offsets
        ).view(pa.string())
        return {
            "formatted": to_binary_array(data, byte_offsets[offsets]).view(pa.string()),
            "turns": pa.ListArray.from_arrays(
                turn_offsets, pa.StructArray.from_arrays(turns, ["role", "text"])
            ),
            "loss_text": concat_token_bytes(
                self.escaper.unescape(loss_texts), turn_offsets
            ).view(pa.string()),
        }

    def _encode(self, segments: pa.Array, memo: dict) -> tuple[np.ndarray, np.ndarray]:
        def encode_words(words: list[bytes]) -> Iterator[bytes]:
            return (
                array("i", ids).tobytes()
                for ids in self.tokenizer.encode_words(
                    [word.decode() for word in words]
                )
            )

        data, offsets = get_bytes_and_offsets(
            encode_by_words(segments, encode_words, memo)
        )
        return data.view(np.int32), np.diff(offsets) // 4


def _split_into_parts(
    turns_df: DataFrame, order_by: list[Column | str], part_bytes: int
) -> DataFrame:
    """Add the ``part`` and ``whole`` columns. The running total of turn sizes is only computed for long conversations."""
    turn_size = F.expr(
        f"bigint(octet_length(role)) + octet_length(text) + {_TURN_BYTES}"
    )
    long_ids_df = (
        turns_df.groupBy(F.col("id").alias("long_id"))
        .agg(F.sum(turn_size).alias("size"))
        .where(f"size > {part_bytes}")
    )
    long_ids_df = materialize(long_ids_df, "long-conversations")
    if long_ids_df.isEmpty():
        return turns_df.selectExpr("*", "0L AS part", "true AS whole")
    short_df, long_df = (
        turns_df.join(long_ids_df, F.expr("id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    long_df = with_window_measures(
        long_df.withColumn("key", F.array("id")),
        ["key"],
        order_by,
        before=SumBefore(turn_size),
    )
    return short_df.selectExpr("*", "0L AS part", "true AS whole").union(
        long_df.selectExpr(*turns_df.columns, f"before DIV {part_bytes}", "false")
    )


def _key_schema(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}, part long, whole boolean"


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + concat_ranges(sizes)


def _rebatch_on_part_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that each batch starts at the first turn of a part. Parts are bounded in size, so batches are too."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        part_starts = pc.indices_nonzero(batch["opens"])
        if pending and len(part_starts):
            last_start = part_starts[-1].as_py()
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = [batch[last_start:]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _assemble_batches(
    batches: Iterator[pa.RecordBatch], codec: Broadcast, memo: Broadcast
) -> Iterator[pa.RecordBatch]:
    for turns in _rebatch_on_part_boundaries(
        split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH)
    ):
        ids, mask, offsets = codec.value.assemble(
            turns["role"], turns["text"], memo.value
        )
        part_starts = pc.indices_nonzero(turns["opens"]).cast(pa.int64()).to_numpy()
        offsets = offsets[np.append(part_starts, len(turns))]
        yield pa.record_batch(
            {
                **{
                    name: turns[name].take(part_starts)
                    for name in ("id", "part", "whole")
                },
                "input_ids": pa.ListArray.from_arrays(offsets, ids),
                "loss_mask": pa.ListArray.from_arrays(offsets, mask),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], codec: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_tokens = np.cumsum(
            pc.list_value_length(batch["input_ids"]).fill_null(0)
        )
        boundaries = [
            *find_run_starts(cumulative_tokens // _TOKENS_PER_BATCH).tolist(),
            len(batch),
        ]
        for chunk in (batch[start:end] for start, end in pairwise(boundaries)):
            decoded = codec.value.decode(chunk["input_ids"], chunk["loss_mask"])
            yield pa.record_batch(
                {**{name: chunk[name] for name in ("id", "part", "whole")}, **decoded}
            )


def _merge_part_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def merge_parts(conv_id, parts: Iterator[dict]) -> tuple:
        sizes, hashers = [0, 0, 0], {
            "turns": hashlib.sha256(),
            "loss": hashlib.sha256(),
        }
        for part in parts:
            sizes = [total + size for total, size in zip(sizes, part["sizes"])]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        turns_digest, loss_digest = (
            part[name] if part["whole"] else hasher.hexdigest()
            for name, hasher in hashers.items()
        )
        return conv_id, sizes[0], turns_digest, sizes[1], loss_digest, sizes[2]

    rows = (
        row
        for batch in split_batches_by_bytes(batches, "turns", PART_BYTES)
        for row in batch.to_pylist()
    )
    digests = (
        merge_parts(conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema)

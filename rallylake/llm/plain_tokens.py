"""Tokenizers that expose the bytes of each token and treat special-token strings as ordinary text."""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from rallylake.llm.batches import to_binary_array, get_bytes_and_offsets
from rallylake.llm.bpe import bytes_to_unicode

_WORDS_PER_CALL = 4096
_SENTENCEPIECE_SPACE = "▁"


class PlainTokenizer(Protocol):
    """A tokenizer that always splits where a space follows a word, so words can be encoded independently."""

    spellings: pa.Array
    """The bytes of each token, indexed by token id."""

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word. Words include their leading whitespace."""


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or not pre_tokenizer.use_regex
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }
        char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This setting is lost when the tokenizer is serialized for a task, so set it here.
        self._tokenizer.encode_special_tokens = True
        for batch in _batch_words(words):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


class SentencePieceTokenizer:
    """A SentencePiece model that adds a prefix space to every text. Each input word must begin with that space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        if any(
            _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE)
            for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that span words.")
        self._lone_space = [model.piece_to_id(_SENTENCEPIECE_SPACE)]

        def piece_to_bytes(token_id: int, piece: str) -> bytes:
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )

        self.spellings = pa.array(
            [piece_to_bytes(token_id, piece) for token_id, piece in enumerate(pieces)],
            pa.binary(),
        )

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        encoded_batches = (
            self._model.encode([word[1:] for word in batch], num_threads=1)
            for batch in _batch_words(words)
        )
        return (ids or self._lone_space for ids in chain.from_iterable(encoded_batches))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions, since executors may not have this package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    """Pickled bytes that deserialize directly to the object they encode."""

    def __reduce_ex__(self, protocol: int):
        return pickle.loads, (bytes(self),)


def concat_token_bytes(tokens: pa.Array, offsets: pa.Array) -> pa.Array:
    """Concatenate the tokens between each pair of consecutive offsets into one binary value, without copying."""
    data, token_offsets = get_bytes_and_offsets(tokens)
    return to_binary_array(data, token_offsets[offsets.to_numpy()])


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )

"""Quality classifier inputs: surface text statistics, heuristic labeling function votes, and hashed features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rallylake.llm.batches import (
    hash_strings,
    splitmix64,
    get_bytes_and_offsets,
    find_run_starts,
    split_words,
)

GOOD, BAD, ABSTAIN = 1, -1, 0

# The most common stop words in English, German, French and Spanish.
_STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el las lo los no para por se su una y"
).split()

# Bit flags for byte classes. Every non-ASCII byte counts as a letter.
_LOWER, _UPPER, _WIDE, _DIGIT, _MARK, _SYMBOL = (1 << bit for bit in range(6))
_ALPHANUMERIC = _LOWER | _UPPER | _WIDE | _DIGIT
_CHAR_CLASSES = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    ".,;:!?'\"()-": _MARK,
}
_BYTE_CLASSES = np.array(
    [
        next(
            (flag for chars, flag in _CHAR_CLASSES.items() if chr(byte) in chars),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_WIDE] * 128,
    np.uint8,
)

_VOWELS = np.isin(np.arange(256), list(b"aeiouyAEIOUY"))
_FIRST_NON_LATIN_BYTE = 0xCD
# Default stop word ratio for scripts that the stop word list does not cover.
_TYPICAL_STOP_WORD_RATIO = 0.3
# A run of one character repeats every 12 bytes, whatever its UTF-8 width.
_REPEAT_PERIOD = 12
_MAX_WORD_LENGTH = 100

# Added to the word count when normalizing word features, to down-weight very short texts.
_SMOOTHING_WORDS = 10


class Labeller(NamedTuple):
    """Labeling function that votes GOOD if a signal is within bounds, else BAD. Abstains below ``least_words`` words.

    A ``decisive`` labeller only flags text that is not natural language at all.
    """

    signal: str
    low: float
    high: float
    least_words: int
    decisive: bool = False


LABELLERS = (
    Labeller("plain_words", 0.6, 1.0, 3),
    Labeller("words_with_symbols", 0.0, 0.25, 3),
    Labeller("words_of_signs_only", 0.0, 0.25, 6),
    Labeller("upper_case_words", 0.0, 0.4, 3),
    Labeller("punctuation_runs", 0.0, 0.25, 3),
    Labeller("letters_and_digits", 0.75, 1.0, 6),
    Labeller("stop_words", 0.04, 0.7, 30),
    Labeller("commonest_word", 0.0, 0.25, 20),
    Labeller("doubled_words", 0.0, 0.25, 8),
    Labeller("echoed_words", 0.0, 0.3, 8),
    Labeller("repeated_pairs", 0.0, 0.6, 10),
    Labeller("repeated_phrases", 0.0, 0.4, 10),
    Labeller("vowelless_words", 0.0, 0.5, 8, decisive=True),
    Labeller("numbers", 0.0, 0.8, 20, decisive=True),
    Labeller("bytes_in_runs", 0.0, 0.5, 1, decisive=True),
    Labeller("bytes_in_blobs", 0.0, 0.8, 1, decisive=True),
)


class TextSignals:
    """Quality signals for a batch of texts. ``shares`` maps each signal to a ratio between 0 and 1 per text."""

    def __init__(self, texts: pa.Array):
        vocabulary, self._ids, self.words = split_words(texts)
        self._rows = np.repeat(np.arange(len(texts)), self.words)
        data, offsets = get_bytes_and_offsets(vocabulary)
        byte_flags = _BYTE_CLASSES[data]
        lengths = np.diff(offsets)
        last = offsets[1:] - 1
        word_flags = np.bitwise_or.reduceat(byte_flags, offsets[:-1])
        alnum_counts = np.add.reduceat(
            byte_flags & _ALPHANUMERIC > 0, offsets[:-1], dtype=np.int64
        )
        trailing_run = (
            (lengths > 1)
            & (data[last] == data[last - 1])
            & (byte_flags[last] & (_MARK | _SYMBOL) > 0)
        )
        is_upper = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (
            alnum_counts > 1
        )
        normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, ".,;:"))

        is_stop_word = pc.is_in(normalized, pa.array(_STOP_WORDS)).to_numpy(
            zero_copy_only=False
        )
        is_non_latin = (data[offsets[:-1]] >= _FIRST_NON_LATIN_BYTE) & (
            word_flags & (_LOWER | _UPPER) == 0
        )
        is_vowelless = (word_flags & (_WIDE | _DIGIT) == 0) & ~np.logical_or.reduceat(
            _VOWELS[data], offsets[:-1]
        )

        self._word_hashes = hash_strings(normalized)
        self._shape_hashes = splitmix64(
            word_flags
            + (byte_flags[last].astype(np.int64) << 6)
            + (trailing_run << 12),
            seed=1,
        )
        tokens = self._word_hashes[self._ids]
        mean_length = np.maximum(self._share(lengths), 1)
        self.shares = {
            "plain_words": self._share(
                (alnum_counts > 0) & (word_flags & _SYMBOL == 0) & ~trailing_run
            ),
            "words_with_symbols": self._share(word_flags & _SYMBOL > 0),
            "words_of_signs_only": self._share(alnum_counts == 0),
            "upper_case_words": self._share(is_upper),
            "punctuation_runs": self._share(trailing_run),
            "letters_and_digits": self._share(alnum_counts / lengths),
            "stop_words": self._share(
                is_stop_word + _TYPICAL_STOP_WORD_RATIO * is_non_latin
            ),
            "commonest_word": self._commonest(tokens),
            "doubled_words": self._echoes(tokens, 1),
            "echoed_words": self._echoes(tokens, 2),
            "repeated_pairs": self._repeats(tokens, 2),
            "repeated_phrases": self._repeats(tokens, 5),
            "vowelless_words": self._share(is_vowelless & (alnum_counts > 2)),
            "numbers": self._share(word_flags & _ALPHANUMERIC == _DIGIT),
            "bytes_in_runs": self._share(_count_repeated_bytes(data, offsets))
            / mean_length,
            "bytes_in_blobs": self._share(
                lengths * ((lengths > _MAX_WORD_LENGTH) & (word_flags & _WIDE == 0))
            )
            / mean_length,
        }

    def votes(self, labellers: tuple[Labeller, ...]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        columns = []
        for signal, low, high, min_words, _ in labellers:
            vote = np.where(
                (low <= self.shares[signal]) & (self.shares[signal] <= high), GOOD, BAD
            )
            columns.append(np.where(self.words >= min_words, vote, ABSTAIN))
        return np.column_stack(columns).astype(np.int8)

    def features(self, num_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash words, word shapes and signals into ``num_features`` columns.

        Returns sparse (rows, indices, values) arrays in COO format. Duplicate entries are additive.
        """
        text_indices = np.arange(len(self.words))
        blocks = [
            (
                self._rows,
                (hashes % np.uint64(num_features)).astype(np.intp)[self._ids],
                1 / (self.words + smoothing)[self._rows],
            )
            for hashes, smoothing in (
                (self._word_hashes, _SMOOTHING_WORDS),
                (self._shape_hashes, 0),
            )
        ]
        for name_hash, ratios in zip(
            hash_strings(pa.array(list(self.shares))), self.shares.values()
        ):
            blocks.append(
                (
                    text_indices,
                    np.full(len(text_indices), int(name_hash) % num_features),
                    ratios,
                )
            )
        return tuple(np.concatenate(parts) for parts in zip(*blocks))

    def _share(self, vocab_values: np.ndarray) -> np.ndarray:
        return self._per_word(self._rows, vocab_values.astype(np.float64)[self._ids])

    def _per_word(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self.words)) / np.maximum(self.words, 1)

    def _tally(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and occurrence count of each distinct hash within a text."""
        keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).view(np.int64))
        starts = find_run_starts(keys)
        return keys[starts] >> 40, np.diff(starts, append=len(keys))

    def _commonest(self, tokens: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words that are repeats of its most frequent word."""
        max_counts = np.ones(len(self.words), np.int64)
        np.maximum.at(max_counts, *self._tally(self._rows, tokens))
        return (max_counts - 1) / np.maximum(self.words, 1)

    def _echoes(self, tokens: np.ndarray, max_lag: int) -> np.ndarray:
        """Return the fraction of words that match one of the previous ``max_lag`` words."""
        is_repeat = np.zeros(len(tokens), bool)
        for lag in range(1, max_lag + 1):
            is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
                self._rows[lag:] == self._rows[:-lag]
            )
        return self._per_word(self._rows[is_repeat])

    def _repeats(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Return the fraction of words that start an n-gram of ``length`` words seen earlier in the same text."""
        num_ngrams = max(len(tokens) - length + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(length):
            hashes = (
                hashes * np.uint64(0xBF58476D1CE4E5B9)
                + tokens[offset : offset + num_ngrams]
            )
        within_text = self._rows[:num_ngrams] == self._rows[length - 1 :]
        rows, occurrences = self._tally(
            self._rows[:num_ngrams][within_text], hashes[within_text]
        )
        return self._per_word(rows, occurrences - 1)


def _count_repeated_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the bytes in each word that equal the byte ``_REPEAT_PERIOD`` positions earlier in that word."""
    positions = np.flatnonzero(data[_REPEAT_PERIOD:] == data[:-_REPEAT_PERIOD])
    word_indices = np.searchsorted(offsets, positions, "right") - 1
    return np.bincount(
        word_indices[positions + _REPEAT_PERIOD < offsets[word_indices + 1]],
        minlength=len(offsets) - 1,
    )

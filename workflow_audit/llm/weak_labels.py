"""Weak supervision for text quality: labelling functions, and a model that learns their accuracies from agreement."""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike

from workflow_audit.llm.logistic import logit, sigmoid
from workflow_audit.llm.words import (
    NON_ASCII,
    NOT_WHITESPACE,
    Words,
    byte_mask,
    mix64,
    translate_bytes,
)

# Default prior accuracy of a labelling function, and the strength of the prior as a pseudo-count of votes.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 5
_MAX_ITERATIONS = 200
# Upper bound on word length, in bytes, for languages written in ASCII.
_MAX_WORD_LENGTH = 64
_FULLWIDTH_TERMINATORS = "。！？"

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _FOREIGN, _SYMBOL = (1 << bit for bit in range(6))
_BYTES_BY_CLASS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _PUNCTUATION: b".,;:!?'\"()-",
    _FOREIGN: NON_ASCII,
    _SYMBOL: NOT_WHITESPACE,
}
_BYTE_CLASS_TABLE = bytes(
    next((flag for flag, members in _BYTES_BY_CLASS.items() if byte in members), 0)
    for byte in range(256)
)


class WordFeatures:
    """Word-level features for a batch, and the text-level metrics derived from them."""

    def __init__(self, words: Words):
        self.words = words
        self._counts = np.maximum(words.by_text.lengths, 1)
        byte_classes = translate_bytes(words.data, _BYTE_CLASS_TABLE)
        self._kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self._first_kind = byte_classes[words.starts]
        self._last_kind = byte_classes[words.ends - 1]
        self._last_byte = words.data[words.ends - 1]

        has_repeated_punctuation = byte_mask(self._last_byte, b"!?") & (
            words.data[words.ends - 2] == self._last_byte
        )
        self.is_decorated = (self._kinds & _SYMBOL > 0) | has_repeated_punctuation
        self.is_shouted = (self._kinds & (_LOWER | _UPPER) == _UPPER) & (
            words.ends - words.starts > 1
        )
        self.is_stutter = ~words.by_text.holding(words.hashes).run_starts()
        self.ends_sentence = (
            byte_mask(self._last_byte, b'.!?"') | self._has_wide_end()
        ) & ~self.is_decorated

    @cached_property
    def is_in_repeated_line(self) -> np.ndarray:
        line_starts = self.words.by_line.bounds[:-1]
        line_ends = self.words.by_line.bounds[1:]
        line_keys = self.words.run_hashes(line_starts, line_ends) + mix64(
            self.words.by_text.owners[line_starts].astype(np.uint64)
        )
        is_duplicate = np.ones(len(line_starts), bool)
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        return np.repeat(is_duplicate, self.words.by_line.lengths)

    def shapes(self) -> np.ndarray:
        """Encode each word's shape as an integer: its character classes, how it starts and ends, and repetition."""
        trailing_symbol = np.where(
            self._last_kind & (_PUNCTUATION | _SYMBOL), self._last_byte, 0
        )
        fields = [
            self._kinds,
            self._first_kind,
            trailing_symbol,
            self.is_decorated,
            self.is_stutter,
            self.is_in_repeated_line,
        ]
        return sum(
            field.astype(np.uint64) << 8 * index for index, field in enumerate(fields)
        )

    def plain_words(self) -> np.ndarray:
        has_letters = self._kinds & (_LOWER | _UPPER | _FOREIGN) > 0
        is_noisy = (
            self.is_decorated
            | self.is_shouted
            | self.is_stutter
            | self.is_in_repeated_line
        )
        return self._share(has_letters & (self._kinds & _DIGIT == 0) & ~is_noisy)

    def decorated_words(self) -> np.ndarray:
        return self._share(self.is_decorated)

    def shouted_words(self) -> np.ndarray:
        return self._share(self.is_shouted)

    def stuttered_words(self) -> np.ndarray:
        return self._share(self.is_stutter)

    def numeric_words(self) -> np.ndarray:
        return self._share(self._kinds & _DIGIT > 0)

    def repeated_lines(self) -> np.ndarray:
        return self._share(self.is_in_repeated_line)

    def sentence_breaks(self) -> np.ndarray:
        """Return the per-word rate of sentence endings followed by a capitalised word; NaN for non-Latin scripts."""
        can_start_sentence = (self._first_kind & (_UPPER | _FOREIGN) > 0) & ~(
            self.is_shouted | self.is_stutter | self.is_decorated
        )
        can_start_sentence[
            self.words.by_text.bounds[:-1][self.words.by_text.lengths > 0]
        ] = False
        break_rate = self._share(
            can_start_sentence
            & np.roll(self.ends_sentence, 1)
            & ~self.is_in_repeated_line
        )
        is_non_latin = (
            self._share(self._kinds & (_LOWER | _UPPER | _FOREIGN) == _FOREIGN) > 0.5
        )
        return np.where(is_non_latin, np.nan, break_rate)

    def finished_lines(self) -> np.ndarray:
        lines = self.words.by_line
        return self._share(
            np.repeat(self.ends_sentence[lines.bounds[1:] - 1], lines.lengths)
        )

    def word_concentration(self) -> np.ndarray:
        """Return the probability that two words sampled at random from a text are identical."""
        sorted_hashes = self.words.by_text.holding(self.words.hashes).sorted()
        is_first = sorted_hashes.run_starts()
        frequencies = np.diff(np.flatnonzero(is_first), append=len(is_first))
        return (
            sorted_hashes.where(is_first)
            .holding(frequencies * (frequencies - 1))
            .sums()
            / self._counts**2
        )

    def unbroken_ascii(self) -> np.ndarray:
        """Return the fraction of bytes in overlong ASCII words, e.g. encoded data. ASCII-only to exclude unspaced scripts."""
        lengths = self.words.ends - self.words.starts
        is_long_ascii = (lengths > _MAX_WORD_LENGTH) & (self._kinds & _FOREIGN == 0)
        return self._share(lengths * is_long_ascii) * self._counts / self.byte_counts()

    def repeated_characters(self) -> np.ndarray:
        """Return the fraction of bytes that are non-whitespace and recur at lag 12, a multiple of every UTF-8 width."""
        data = self.words.data
        repeat_offsets = np.flatnonzero(
            (data[12:] == data[:-12]) & (data[12:] > ord(" "))
        )
        starts = self.words.text_starts[:-1]
        ends = self.words.text_starts[1:]
        counts = np.searchsorted(
            repeat_offsets, np.maximum(ends - 12, starts)
        ) - np.searchsorted(repeat_offsets, starts)
        return counts / self.byte_counts()

    def compressed_size(self) -> np.ndarray:
        """Return the ratio of zlib-compressed size to original size, a language-independent entropy estimate."""
        sizes = [
            len(zlib.compress(self.words.data[start:end], 1))
            for start, end in pairwise(self.words.text_starts)
        ]
        return np.array(sizes) / self.byte_counts()

    def word_counts(self) -> np.ndarray:
        return self.words.by_text.lengths

    def byte_counts(self) -> np.ndarray:
        return np.diff(self.words.text_starts)

    def _has_wide_end(self) -> np.ndarray:
        has_terminator = np.zeros(len(self._last_byte), bool)
        non_ascii_indices = np.flatnonzero(self._last_byte >= 0x80)
        suffixes = (
            self.words.data[self.words.ends[non_ascii_indices, None] - [3, 2, 1]]
            .view("S3")
            .ravel()
        )
        has_terminator[non_ascii_indices] = np.isin(
            suffixes, [char.encode() for char in _FULLWIDTH_TERMINATORS]
        )
        return has_terminator

    def _share(self, word_values: np.ndarray) -> np.ndarray:
        return self.words.by_text.holding(word_values).sums() / self._counts


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes good (1) or bad (-1) if its metric is in that range, and otherwise abstains (0).

    The metric is smoothed towards ``neutral`` with a pseudo-count of ``padding``, in units of ``size``. A text of any
    length can therefore get a vote, but shorter texts need stronger evidence.
    """

    measure: Callable[[WordFeatures], np.ndarray]
    bad: tuple[float, float]
    good: tuple[float, float] = (np.nan, np.nan)
    neutral: float = 0.0
    size: Callable[[WordFeatures], np.ndarray] = WordFeatures.word_counts
    padding: int = 15
    assumed_accuracy: float = _ASSUMED_ACCURACY

    def votes(self, features: WordFeatures) -> np.ndarray:
        size = self.size(features)
        smoothed = (self.measure(features) * size + self.neutral * self.padding) / (
            size + self.padding
        )
        is_good, is_bad = (
            (low <= smoothed) & (smoothed <= high)
            for low, high in (self.good, self.bad)
        )
        return is_good.astype(np.int8) - is_bad


@dataclass(frozen=True)
class CharacterLabeller(Labeller):
    """Byte-level labelling function that votes only in extreme cases and so has very high precision."""

    size: Callable[[WordFeatures], np.ndarray] = WordFeatures.byte_counts
    padding: int = 40
    assumed_accuracy: float = 0.999


# Quality heuristics for prose.
LABELLERS = (
    Labeller(WordFeatures.plain_words, bad=(0, 0.6), good=(0.75, 1), neutral=0.675),
    Labeller(
        WordFeatures.decorated_words, bad=(0.25, 1), good=(0, 0.05), neutral=0.099
    ),
    Labeller(
        WordFeatures.sentence_breaks, bad=(0, 0.01), good=(0.025, 0.5), neutral=0.0225
    ),
    Labeller(WordFeatures.finished_lines, bad=(0, 0.2), good=(0.7, 1), neutral=0.45),
    Labeller(
        WordFeatures.word_concentration, bad=(0.06, 1), good=(0, 0.025), neutral=0.0425
    ),
    Labeller(WordFeatures.shouted_words, bad=(0.4, 1), neutral=0.25),
    Labeller(WordFeatures.stuttered_words, bad=(0.25, 1), neutral=0.125),
    Labeller(WordFeatures.numeric_words, bad=(0.4, 1), neutral=0.25),
    Labeller(WordFeatures.repeated_lines, bad=(0.5, 1), neutral=0.25),
    CharacterLabeller(WordFeatures.unbroken_ascii, bad=(0.7, 1)),
    CharacterLabeller(WordFeatures.repeated_characters, bad=(0.6, 1)),
    CharacterLabeller(WordFeatures.compressed_size, bad=(0, 0.05), neutral=0.5),
)


@dataclass(frozen=True)
class LabelModel:
    """Model of conditionally independent labellers, with per-labeller accuracies and class prior ``good_share``."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        prior_accuracy: ArrayLike = _ASSUMED_ACCURACY,
    ) -> LabelModel:
        """Fit by expectation-maximisation, given the distinct vote patterns and the number of texts with each."""
        prior_accuracy = np.full(patterns.shape[1], prior_accuracy)
        model = cls(0.5, prior_accuracy)
        total_votes = counts @ (patterns != 0) + _ASSUMED_VOTES
        for _ in range(_MAX_ITERATIONS):
            prob_good = model.posterior(patterns)
            correct_votes = (counts * prob_good) @ (patterns > 0) + (
                counts * (1 - prob_good)
            ) @ (patterns < 0)
            accuracies = (correct_votes + prior_accuracy * _ASSUMED_VOTES) / total_votes
            model = cls((counts @ prob_good + 1) / (counts.sum() + 2), accuracies)
            if np.allclose(model.posterior(patterns), prob_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        return sigmoid(logit(self.good_share) + votes @ logit(self.accuracies))

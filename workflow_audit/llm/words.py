"""Vectorised tokenization and word hashing on the UTF-8 bytes of a text batch, without a Python object per word."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workflow_audit.llm.ragged import Ragged, prefix_sums

WHITESPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(0x80, 0x100))
NOT_WHITESPACE = bytes(range(0x100)).translate(None, WHITESPACE)
ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + NON_ASCII

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """All words in a batch, indexed consecutively across texts.

    Attributes:
        data: The concatenated bytes of all texts, each followed by a line feed. Null texts are treated as empty.
        text_starts: The start offset of each text in ``data``, followed by the end offset of the last text.
        starts, ends: The start and end offsets of each word in ``data``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> Words:
        """Tokenize texts into maximal runs of ``word_bytes``."""
        data, text_starts = _concat_texts(texts)
        boundaries = np.flatnonzero(np.diff(byte_mask(data, word_bytes), prepend=False))
        return cls(data, text_starts, boundaries[0::2].copy(), boundaries[1::2].copy())

    @classmethod
    def of_letters(cls, texts: pa.Array, punctuation: bytes = b"") -> Words:
        """Tokenize texts into lowercase runs of Unicode letters and marks, keeping word-internal apostrophes.

        Each byte in ``punctuation`` becomes a separate token.
        """
        data, text_starts = _concat_texts(
            pc.utf8_lower(
                pc.replace_substring(texts, "\N{RIGHT SINGLE QUOTATION MARK}", "'")
            )
        )
        in_word = _letter_byte_mask(data)
        apostrophes = np.flatnonzero(data == ord("'"))
        in_word[apostrophes] = in_word[apostrophes - 1] & in_word[apostrophes + 1]
        is_punct = byte_mask(data, punctuation)
        is_first = in_word & ~np.roll(in_word, 1)
        is_last = in_word & ~np.roll(in_word, -1)
        return cls(
            data,
            text_starts,
            np.flatnonzero(is_first | is_punct),
            np.flatnonzero(is_last | is_punct) + 1,
        )

    @cached_property
    def by_text(self) -> Ragged:
        """Word indices grouped by text."""
        return Ragged(
            np.arange(len(self.starts)), np.searchsorted(self.starts, self.text_starts)
        )

    @cached_property
    def by_line(self) -> Ragged:
        """Word indices grouped by line, omitting lines with no words."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        return Ragged(self.by_text.values, np.union1d([0], line_ends))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the rolling hash of each word range ``[start, end)``, in constant time per range."""
        prefix_hashes, inverse_powers = self._polynomial
        return mix64(
            (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
        )

    def shingle_sets(self, segments: Ragged, width: int) -> Ragged:
        """Return the sorted, distinct ``width``-word shingle hashes per text or line. Shorter ones yield one shingle."""
        counts = np.maximum(segments.lengths - width + 1, segments.lengths > 0)
        starts = Ragged.ranges(segments.bounds[:-1], counts)
        ends = np.minimum(starts.values + width, np.repeat(segments.bounds[1:], counts))
        return starts.holding(self.run_hashes(starts.values, ends)).distinct()

    def spans(self, first: np.ndarray, last: np.ndarray) -> pa.StructArray:
        """Return ``start`` and ``end`` code point offsets within the text for each word range ``[first, last]``."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                self.text_starts[self.by_text.owners[first]],
                self.starts[first],
                self.ends[last],
            )
        )
        return pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_HASH_BASE, _INVERSE_HASH_BASE)
        )
        return prefix_sums(self.hashes * powers), inverse_powers


def byte_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate_bytes(data, bytes(byte in members for byte in range(0x100))).view(
        bool
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. ``translate`` is several times faster than array indexing."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, processed in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _HASH_BASE
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunks = Ragged.ranges(1, (lengths[long_spans] - 1) // 8)
    span_ids = long_spans[tail_chunks.owners]
    chunk_offsets = 8 * tail_chunks.values
    hashes[long_spans] += tail_chunks.holding(
        hash_chunks(starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets)
    ).sums()
    return hashes


def utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must be fresh (unsliced) compute function output."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.cast(pa.large_string()).buffers()
    starts = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data, np.uint8, starts[-1]), starts


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8_buffers(
        pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n", null_handling="replace"
        )
    )


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    is_letter = byte_mask(data, string.ascii_letters.encode())
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = [
        code_point
        for code_point in np.unique(code_points).tolist()
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    is_letter[non_ascii] = np.isin(code_points, np.array(letters, code_points.dtype))[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return is_letter

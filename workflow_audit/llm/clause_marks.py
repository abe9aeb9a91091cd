"""Punctuation-aware tokenization that detects soft line wraps and classifies quotation marks as opening or closing."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workflow_audit.llm.clause_grammar import Symbol
from workflow_audit.llm.words import WHITESPACE, Words, byte_mask

# Opening and closing quotation marks are normalized to these two control characters.
_OPEN, _CLOSE = "\x02", "\x03"
_QUOTE_NORMALIZATION = dict.fromkeys("“„«", _OPEN) | dict.fromkeys('"”»', _CLOSE)
_SYMBOL_TO_PUNCTUATION = {
    Symbol.OPEN: _OPEN,
    Symbol.CLOSE: _CLOSE,
    Symbol.PAUSE: ",:",
    Symbol.STOP: ".!?;",
    Symbol.BREAK: "\n",
}

PUNCTUATION_TO_SYMBOL = {
    mark: symbol for symbol, marks in _SYMBOL_TO_PUNCTUATION.items() for mark in marks
}


def tokenize_with_punctuation(texts: pa.Array) -> Words:
    """Split texts into lowercase words, with each mark in ``PUNCTUATION_TO_SYMBOL`` as a separate token.

    A line break before a lowercase letter is a soft wrap and is treated as a space. Opening and closing quote glyphs
    vary by language, so a quote with whitespace on only one side is classified by that side, and the rest by glyph.
    """
    texts = pc.replace_substring_regex(texts, r"\n([ \t]*\p{Ll})", r" \1")
    for quote_char, replacement in _QUOTE_NORMALIZATION.items():
        texts = pc.replace_substring(texts, quote_char, replacement)
    words = Words.of_letters(texts, "".join(PUNCTUATION_TO_SYMBOL).encode())
    quote_positions = np.flatnonzero(byte_mask(words.data, (_OPEN + _CLOSE).encode()))
    boundary_before = byte_mask(words.data[quote_positions - 1], WHITESPACE + b"([")
    boundary_after = byte_mask(
        words.data[quote_positions + 1], WHITESPACE + b")].,;:!?"
    )
    data = words.data.copy()
    (
        data[quote_positions[boundary_before & ~boundary_after]],
        data[quote_positions[boundary_after & ~boundary_before]],
    ) = ord(_OPEN), ord(_CLOSE)
    return replace(words, data=data)

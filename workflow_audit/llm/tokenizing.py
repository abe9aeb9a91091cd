"""Batch text tokenization using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import Words

# A worker clears its word cache once the cached strings and token ids exceed this many bytes.
MEMO_BYTES = 2**26

_ENCODE_BATCH_SIZE = 256
# Synthetic text covering edge cases that a tokenizer might handle differently at word boundaries.
_PROBE_TEXT = "It's  a\tTEST, isn't it?\r\n\nSo: 3.14 x_y \N{COMBINING ACUTE ACCENT}e café ΟΔΟΣ 漢字 's "


class TextEncoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    With ``by_word``, texts are split on ASCII whitespace and each distinct word is encoded once and cached, which is
    several times faster. This is exact only for tokenizers that discard whitespace and encode words independently,
    so a tokenizer is rejected if its word-level and full-text encodings of a probe text differ.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_word = by_word
        self._forget()
        if by_word and list(self._encode_texts(_PROBE_TEXT.split()).values) != list(
            self._encode_texts([_PROBE_TEXT]).values
        ):
            raise ValueError(
                "This tokenizer does not encode words independently, so by_word would change its ids."
            )

    def __reduce__(self):
        return TextEncoder, (self._definition, self._end_id, self._by_word)

    def encode(self, texts: pa.Array) -> Ragged:
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_texts(texts.fill_null("").to_pylist())
        )
        return Ragged.of_lengths(
            np.insert(ids.values, ids.bounds[1:], self._end_id), ids.lengths + 1
        )

    @cached_property
    def _tokenizer(self):
        # Import lazily so that other operators work without this optional dependency.
        from tokenizers import Tokenizer

        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        if (
            self._known.nbytes
            + self._known_ids.values.nbytes
            + self._known_ids.bounds.nbytes
            > MEMO_BYTES
        ):
            self._forget()
        words = Words.split(texts)
        dict_encoded = words.strings().dictionary_encode()
        # index_in rebuilds its hash table on every call, so hash the small batch dictionary and probe with the cache.
        dict_indices = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._remember(dict_encoded.dictionary.take(cache_misses))
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices.to_numpy())
        return Ragged(ids.values, ids.bounds[words.by_text.bounds])

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), _to_ragged([])

    def _remember(self, words: pa.StringArray) -> None:
        cached_ids = self._known_ids
        new_ids = self._encode_texts(words.to_pylist())
        bounds = np.append(
            cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]
        )
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = Ragged(np.append(cached_ids.values, new_ids.values), bounds)

    def _encode_texts(self, texts: list[str]) -> Ragged:
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _to_ragged([encoding.ids for encoding in chain.from_iterable(encodings)])


def _to_ragged(lists: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(lists), np.uint32), list(map(len, lists))
    )

"""Tests for the vectorized batch helpers, compared against pure Python."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingles
from workflow_audit.llm.logistic import fit_logistic, sigmoid
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import Words

WORD = r"[^\x20\x09-\x0D]+"
text_fragments = st.sampled_from(
    [*"ab \n\t\x00é🚀\u00a0", "abcdefgh", "abcdefghabcdefgh"]
)
text_batches = st.lists(st.none() | st.lists(text_fragments).map("".join), max_size=6)
property_test_settings = settings(max_examples=300, deadline=None, database=None)


@property_test_settings
@given(text_batches)
def test_split_returns_expected_words_spans_and_hashes(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    matches = [list(re.finditer(WORD, text or "")) for text in texts]
    expected_words = [match[0] for text_matches in matches for match in text_matches]
    word_indices = words.by_text.values

    assert words.strings().to_pylist() == expected_words
    assert words.by_text.lengths.tolist() == list(map(len, matches))
    assert [
        tuple(span.values())
        for span in words.spans(word_indices, word_indices).to_pylist()
    ] == [match.span() for text_matches in matches for match in text_matches]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )
    words_per_line = [
        len(re.findall(WORD, line))
        for text in texts
        for line in (text or "").split("\n")
    ]
    assert words.by_line.lengths.tolist() == [
        count for count in words_per_line if count
    ]


@property_test_settings
@given(text_batches, st.integers(1, 4))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    words = Words.split(pa.array(texts, pa.string()))
    hashed_sets = words.shingle_sets(words.by_text, width)
    reference_sets = [shingles(re.findall(WORD, text or ""), width) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed_sets[i]) & set(hashed_sets[j])) == len(
            reference_sets[i] & reference_sets[j]
        )
    assert hashed_sets.lengths.tolist() == list(map(len, reference_sets))


def test_letter_tokenization_handles_multiple_scripts_and_keeps_inner_apostrophes():
    words = Words.of_letters(pa.array(["Don’t 'ÉTÉ' x2y, हिन्दी—漢字!", None]), b",!")
    assert words.strings().to_pylist() == [
        "don't",
        "été",
        "x",
        "y",
        ",",
        "हिन्दी",
        "漢字",
        "!",
    ]


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 4))
    true_weights = np.array([2.0, -1.0, 0.0, 0.5])
    column_indices = Ragged.ranges(0, np.full(*features.shape))
    fitted_weights = fit_logistic(
        column_indices,
        features.ravel(),
        sigmoid(features @ true_weights),
        np.ones(500),
        np.zeros(4),
        1e-6,
    )
    assert np.allclose(fitted_weights, true_weights, atol=0.05)

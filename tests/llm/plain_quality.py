"""Non-vectorized reference implementation of the quality classifier."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

from tests.llm.corpus import mixed, word_hash
from workflow_audit.llm.quality import WEIGHT_COUNT
from workflow_audit.llm.weak_labels import LABELLERS, CharacterLabeller

CHAR_CLASS_PATTERNS = [
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:!?'\"()-]",
    rb"[\x80-\xff]",
    rb"[^a-zA-Z0-9.,;:!?'\"()\x80-\xff-]",
]
LOWER, UPPER, DIGIT, PUNCTUATION, FOREIGN, SYMBOL = (1 << bit for bit in range(6))


class Word(NamedTuple):
    text: bytes
    kinds: int
    decorated: bool
    shouted: bool
    stutter: bool
    in_repeated_line: bool
    ends_sentence: bool


def kinds(text: bytes) -> int:
    return sum(
        1 << bit
        for bit, pattern in enumerate(CHAR_CLASS_PATTERNS)
        if re.search(pattern, text)
    )


def tokenize_lines(data: bytes) -> list[list[Word]]:
    lines, seen_lines, prev_text = [], set(), None
    for line in filter(None, (tuple(line.split()) for line in data.split(b"\n"))):
        lines.append([])
        for text in line:
            char_mask = kinds(text)
            is_decorated = bool(char_mask & SYMBOL) or text.endswith((b"!!", b"??"))
            is_all_caps = char_mask & (LOWER | UPPER) == UPPER and len(text) > 1
            ends_sentence = text.decode()[-1] in '.!?"。！？' and not is_decorated
            lines[-1].append(
                Word(
                    text,
                    char_mask,
                    is_decorated,
                    is_all_caps,
                    text == prev_text,
                    line in seen_lines,
                    ends_sentence,
                )
            )
            prev_text = text
        seen_lines.add(line)
    return lines


def votes(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode() + b"\n"
    lines = tokenize_lines(data)
    words = [word for line in lines for word in line]
    num_words = max(len(words), 1)

    def is_noisy(word: Word) -> bool:
        return word.decorated or word.shouted or word.stutter or word.in_repeated_line

    def is_sentence_boundary(prev_word: Word, word: Word) -> bool:
        return (
            prev_word.ends_sentence
            and kinds(word.text[:1]) in (UPPER, FOREIGN)
            and not is_noisy(word)
        )

    letter_masks = [word.kinds & (LOWER | UPPER | FOREIGN) for word in words]
    word_metrics = {
        "plain_words": sum(
            mask > 0 and not w.kinds & DIGIT and not is_noisy(w)
            for w, mask in zip(words, letter_masks)
        ),
        "decorated_words": sum(word.decorated for word in words),
        "sentence_breaks": (
            math.nan
            if letter_masks.count(FOREIGN) > num_words / 2
            else sum(map(is_sentence_boundary, words, words[1:]))
        ),
        "finished_lines": sum(len(line) for line in lines if line[-1].ends_sentence),
        "word_concentration": sum(
            n * (n - 1) for n in Counter(word.text for word in words).values()
        )
        / num_words,
        "shouted_words": sum(word.shouted for word in words),
        "stuttered_words": sum(word.stutter for word in words),
        "numeric_words": sum(word.kinds & DIGIT > 0 for word in words),
        "repeated_lines": sum(word.in_repeated_line for word in words),
    }
    byte_metrics = {
        "unbroken_ascii": sum(
            len(word.text)
            for word in words
            if len(word.text) > 64 and word.text.isascii()
        ),
        "repeated_characters": sum(
            byte == lead_byte > 32 for byte, lead_byte in zip(data, data[12:])
        ),
        "compressed_size": len(zlib.compress(data, 1)),
    }
    doc_votes = []
    for labeller in LABELLERS:
        name = labeller.measure.__name__
        total, size = (
            (byte_metrics[name], len(data))
            if name in byte_metrics
            else (word_metrics[name], len(words))
        )
        smoothed = (total + labeller.neutral * labeller.padding) / (
            size + labeller.padding
        )
        doc_votes.append(
            (labeller.good[0] <= smoothed <= labeller.good[1])
            - (labeller.bad[0] <= smoothed <= labeller.bad[1])
        )
    return tuple(doc_votes)


def posterior_good_probability(
    good_prior: float, accuracies: list[float], doc_votes: tuple[int, ...]
) -> float:
    def likelihood(label: int) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(doc_votes, accuracies)
            if vote
        )

    return (
        good_prior
        * likelihood(1)
        / (good_prior * likelihood(1) + (1 - good_prior) * likelihood(-1))
    )


def fit_label_model(vote_matrix: list[tuple[int, ...]]) -> tuple[float, list[float]]:
    """Estimate the prior probability of a good text and each labeller's accuracy using expectation-maximisation."""
    good_prior, accuracies = 0.5, [labeller.assumed_accuracy for labeller in LABELLERS]
    for _ in range(100):
        posteriors = [
            posterior_good_probability(good_prior, accuracies, doc_votes)
            for doc_votes in vote_matrix
        ]
        good_prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        for i, labeller in enumerate(LABELLERS):
            correct_probs = [
                p if doc_votes[i] > 0 else 1 - p
                for p, doc_votes in zip(posteriors, vote_matrix)
                if doc_votes[i]
            ]
            accuracies[i] = (sum(correct_probs) + 5 * labeller.assumed_accuracy) / (
                len(correct_probs) + 5
            )
    return good_prior, accuracies


def score(
    text: str | None,
    doc_votes: tuple[int, ...],
    good_prior: float,
    accuracies: list[float],
    weights,
) -> float:
    words = [word for line in tokenize_lines((text or "").encode()) for word in line]
    total = 0.0
    prev_shape = 0
    for word in words:
        trailing_symbol = (
            word.text[-1] if kinds(word.text[-1:]) in (PUNCTUATION, SYMBOL) else 0
        )
        shape_features = [
            word.kinds,
            kinds(word.text[:1]),
            trailing_symbol,
            word.decorated,
            word.stutter,
            word.in_repeated_line,
        ]
        shape = mixed(int.from_bytes(shape_features, "little"))
        num_buckets = WEIGHT_COUNT // 2
        total += weights[word_hash(word.text) % num_buckets]
        total += (
            weights[num_buckets + shape % num_buckets]
            + weights[num_buckets + mixed(3 * prev_shape + shape) % num_buckets]
        )
        prev_shape = shape
    char_votes = [
        vote * isinstance(labeller, CharacterLabeller)
        for vote, labeller in zip(doc_votes, LABELLERS)
    ]
    base_prob = posterior_good_probability(good_prior, accuracies, char_votes)
    return (
        base_prob / (base_prob + (1 - base_prob) * math.exp(-total / (len(words) + 10)))
        if words
        else 0.0
    )

"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and Spark counts the vote patterns. From those counts alone, expectation-
maximisation estimates each heuristic's accuracy (``weak_labels``). The posteriors then serve as soft labels for a
linear model over hashed words, word shapes and shape bigrams, which also scores texts on which all labellers abstain.
These features carry no signal for long runs without whitespace, so the model uses the log-odds from the character-level
heuristics as an offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.logistic import fit_logistic, logit, sigmoid
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.weak_labels import (
    LABELLERS,
    CharacterLabeller,
    Labeller,
    LabelModel,
    WordFeatures,
)
from workflow_audit.llm.words import Words, mix64
from workflow_audit.llm.workers import (
    map_batches,
    expand_document_fields,
    map_text_column,
    sanitize_text,
)

# Words are hashed into one half of the weights and shapes into the other.
WEIGHT_COUNT = 2**12

# Pseudo-count added to each text's word count, so that very short texts score near the base rate.
_SMOOTHING_WORDS = 10
_L2_PENALTY = 0.02
_SAMPLE_HASH_RANGE = 2**62


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model, and linear weights that adjust its log-odds from the character-level heuristics."""

    labellers: Sequence[Labeller]
    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        features = WordFeatures(Words.split(texts))
        by_text = features.words.by_text
        weight_sums = np.bincount(
            by_text.owners,
            self.weights[_hash_features(features)].sum(axis=0),
            len(by_text),
        )
        base_log_odds = _compute_base_log_odds(
            self.labellers,
            self.labels,
            lambda index: self.labellers[index].votes(features),
        )
        log_odds = base_log_odds + weight_sums / (by_text.lengths + _SMOOTHING_WORDS)
        return pa.array(np.where(by_text.lengths > 0, sigmoid(log_odds), 0.0))


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Estimate the labellers' accuracies on all documents, and train the linear model on at most ``sample_size`` texts.

    Sampling uses a seeded hash of the text, so duplicates count once and results are deterministic. The driver collects
    at most ``WEIGHT_COUNT`` features per sampled text, plus one count per vote pattern. If the input is empty or no
    document gets a vote, the model learns nothing and scores ordinary texts 0.5.
    """
    texts = docs.select(sanitize_text())
    vote_counts = (
        map_batches(texts, partial(_label_batch, labellers), "votes ARRAY<BYTE>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    patterns = _to_vote_matrix(vote_counts, labellers)
    counts = vote_counts["count"].to_numpy()
    order = np.lexsort(patterns.T)
    label_model = LabelModel.fit(
        patterns[order],
        counts[order],
        [labeller.assumed_accuracy for labeller in labellers],
    )

    sampled_texts = texts.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_SAMPLE_HASH_RANGE))
    )
    sampled_texts = sampled_texts.where(
        F.col("draw")
        < _SAMPLE_HASH_RANGE * sample_size // max(int(counts.sum()), sample_size)
    )
    schema = "draw LONG, votes ARRAY<BYTE>, columns ARRAY<SHORT>, shares ARRAY<FLOAT>"
    examples = map_batches(
        sampled_texts.dropDuplicates(["draw"]),
        partial(_build_training_examples, labellers),
        schema,
    )
    sample = (
        examples.where(F.exists("votes", lambda vote: vote != 0))
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )

    votes = _to_vote_matrix(sample, labellers)
    soft_labels = label_model.posterior(votes)
    base_log_odds = _compute_base_log_odds(
        labellers, label_model, lambda index: votes[:, index]
    )
    columns = Ragged.from_arrow(sample["columns"])
    frequencies = Ragged.from_arrow(sample["shares"]).values
    weights = fit_logistic(
        columns,
        frequencies,
        soft_labels,
        np.ones(len(soft_labels)),
        np.zeros(WEIGHT_COUNT),
        _L2_PENALTY,
        base_log_odds,
    )
    return QualityModel(labellers, label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return one row per input row: ``doc_id``, a ``score`` from 0 to 1, and ``keep``, true if ``score >= threshold``.

    The score depends only on the text, which is never truncated, so ids may be null or duplicated. Null texts and texts
    with no words score 0. Long runs of encoded data or repeated characters are rejected, but prose in a script without
    spaces is not. Empty input yields an empty result.
    """
    score = map_text_column(docs, model.scores, "DOUBLE")
    return expand_document_fields(docs, F.struct(score.alias("score"))).withColumn(
        "keep", F.col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` would keep, preserving all columns. Requires no shuffle."""
    return docs.where(map_text_column(docs, model.scores, "DOUBLE") >= threshold)


def _compute_base_log_odds(
    labellers: Sequence[Labeller],
    label_model: LabelModel,
    get_votes: Callable[[int], np.ndarray],
) -> np.ndarray:
    indices = [
        index
        for index, labeller in enumerate(labellers)
        if isinstance(labeller, CharacterLabeller)
    ]
    return logit(label_model.good_share) + sum(
        get_votes(index) * logit(label_model.accuracies[index]) for index in indices
    )


def _hash_features(features: WordFeatures) -> np.ndarray:
    """Return three feature indices per word: for the word, its shape, and its shape bigram with the previous word."""
    shapes = mix64(features.shapes())
    by_text = features.words.by_text
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[by_text.bounds[:-1][by_text.lengths > 0]] = 0
    half = WEIGHT_COUNT // 2
    indices = (
        np.stack([features.words.hashes, shapes, mix64(3 * prev_shapes + shapes)])
        & (half - 1)
    ).view(np.int64)
    indices[1:] += half
    return indices


def _apply_labellers(
    features: WordFeatures, labellers: Sequence[Labeller]
) -> pa.ListArray:
    votes = np.column_stack([labeller.votes(features) for labeller in labellers])
    return Ragged.of_lengths(
        votes.ravel(), np.full(len(votes), len(labellers))
    ).to_arrow()


def _label_batch(labellers: Sequence[Labeller], batch: pa.RecordBatch) -> dict:
    return {
        "votes": _apply_labellers(WordFeatures(Words.split(batch["text"])), labellers)
    }


def _to_vote_matrix(table: pa.Table, labellers: Sequence[Labeller]) -> np.ndarray:
    return Ragged.from_arrow(table["votes"]).values.reshape(-1, len(labellers))


def _build_training_examples(
    labellers: Sequence[Labeller], batch: pa.RecordBatch
) -> dict:
    features = WordFeatures(Words.split(batch["text"]))
    by_text = features.words.by_text
    flat_indices, counts = np.unique(
        by_text.owners * WEIGHT_COUNT + _hash_features(features), return_counts=True
    )
    rows, feature_indices = np.divmod(flat_indices, WEIGHT_COUNT)
    columns = Ragged.of_lengths(
        feature_indices.astype(np.int16), np.bincount(rows, minlength=len(batch))
    )
    frequencies = (counts / (by_text.lengths[rows] + _SMOOTHING_WORDS)).astype(
        np.float32
    )
    return {
        "draw": batch["draw"],
        "votes": _apply_labellers(features, labellers),
        "columns": columns.to_arrow(),
        "shares": columns.holding(frequencies).to_arrow(),
    }

"""Word-level language identification with backoff to character n-grams (based on Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known character n-grams, starting with the longest and backing off to shorter ones. Unseen
features get the same smoothing floor in every language. A text's scores are the sums over its words.

The model is a table that grows with the corpus. A bounded number of its most frequent features is broadcast to the
workers, which score most words map-side. The remaining words are joined to the table, so the bound does not affect
the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.control import let
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import Words, hash_spans, utf8_buffers
from workflow_audit.llm.workers import (
    map_batches,
    expand_document_fields,
    struct_of,
    map_text_column,
    sanitize_text,
)
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.session import materialize, workspace

UNDETERMINED = "und"

# A feature's order is its n-gram length in characters, or this sentinel for a whole word.
_WORD_ORDER = 0
_LANG_ORDER_KEY = ["lang", "order"]
# A feature's level is its log-scaled count bucket, so a corpus of any size has at most about 500 levels.
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class _FrequencyIndex:
    """Index for one order, mapping each feature hash to its languages and their log frequencies above the floor."""

    hashes: np.ndarray
    entries: Ragged
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: Ragged, language_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        positions = np.searchsorted(self.hashes, features.values).clip(
            max=len(self.hashes) - 1
        )
        matches = features.holding(positions).where(
            self.hashes[positions] == features.values
        )
        entries = self.entries.take(matches.values)
        flat_indices = (
            matches.owners[entries.owners] * language_count
            + self.languages[entries.values]
        )
        totals = np.bincount(
            flat_indices, self.gains[entries.values], len(features) * language_count
        )
        return (
            totals.reshape(-1, language_count)
            / np.maximum(matches.lengths, 1)[:, None],
            matches.lengths > 0,
        )


@dataclass(frozen=True)
class _BroadcastFeatures:
    """The features broadcast to the workers, keyed by order in backoff sequence. This may be the entire model."""

    language_count: int
    frequencies: dict[int, _FrequencyIndex]
    is_whole: bool

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-language ``totals`` and the ``rare`` words that need the full model to be scored."""
        words = Words.of_letters(texts)
        encoded = words.strings().dictionary_encode()
        orders = [
            order for order in self.frequencies if self.is_whole or order == _WORD_ORDER
        ]
        word_scores, is_known = self._back_off(encoded.dictionary, orders)
        word_ids = words.by_text.holding(encoded.indices.to_numpy())
        totals = [
            np.bincount(word_ids.owners, scores[word_ids.values], len(texts))
            for scores in word_scores.T
        ]
        rare_ids = word_ids.where(~(is_known | self.is_whole)[word_ids.values])
        return struct_of(
            has_letter=pc.match_substring_regex(texts, r"\pL").fill_null(False),
            totals=_to_list_array(np.column_stack(totals)),
            rare=rare_ids.lists_of(encoded.dictionary.take(rare_ids.values)),
        )

    def score_words(self, batch: pa.RecordBatch) -> dict:
        scores, _ = self._back_off(batch["word"], list(self.frequencies))
        return {"word": batch["word"], "scores": _to_list_array(scores)}

    def _back_off(
        self, words: pa.StringArray, orders: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(words), self.language_count))
        is_known = np.zeros(len(words), bool)
        for order in orders:
            unscored = np.flatnonzero(~is_known)
            features = _hash_features(words.take(unscored), order)
            scores[unscored], is_known[unscored] = self.frequencies[order].mean_gains(
                features, self.language_count
            )
        return scores, is_known


@dataclass(frozen=True)
class LanguageModel:
    """The frequency of every word and n-gram in each language.

    Attributes:
        languages: Language labels in alphabetical order.
        features: Materialized table of ``order``, ``feature``, ``level`` and ``gains`` (log frequencies above the floor).
        common: The subset of ``features`` that is broadcast to the workers.
        joined_orders: The backoff sequence, up to the last order that ``common`` does not fully cover.
    """

    languages: list[str]
    features: DataFrame
    common: _BroadcastFeatures
    joined_orders: list[int]


def fit_language_model(
    docs: DataFrame, max_ngram_size: int = 4, max_entries: int = 400_000
) -> LanguageModel:
    """Fit a model by counting the words and n-grams of all texts with a non-null ``lang``, including duplicate rows.

    The model retains every feature. At most ``max_entries`` word frequencies, and as many for each n-gram order, are
    broadcast to the workers.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).where(
        F.isnotnull("lang")
    )
    total_count = F.sum("count").alias("count")
    partial_word_counts = map_batches(
        labelled, _count_words, "lang STRING, word STRING, count LONG"
    )
    word_counts = partial_word_counts.groupBy("lang", "word").agg(total_count)
    schema = "lang STRING, `order` LONG, feature LONG, count LONG"
    with workspace(docs.sparkSession, "language-model") as persist:
        partial_feature_counts = map_batches(
            word_counts, partial(_count_features, max_ngram_size), schema
        )
        feature_counts = persist(
            partial_feature_counts.groupBy(*_LANG_ORDER_KEY, "feature").agg(total_count)
        )
        floors = persist(_compute_smoothing_floors(feature_counts))
        gain = F.log(F.col("count") / F.col("floor")).cast("float")
        gains = F.map_from_entries(F.collect_list(F.struct("lang", gain))).alias(
            "gains"
        )
        level = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.sum("count"))).alias("level")
        features = materialize(
            feature_counts.join(floors, _LANG_ORDER_KEY)
            .groupBy("order", "feature")
            .agg(level, gains)
        )
        languages = sorted({row["lang"] for row in floors.collect()})

    cutoffs = _compute_broadcast_cutoffs(features, max_entries)
    orders = _orders(max_ngram_size)
    cutoff = F.get(
        F.lit([cutoffs.get(order, -1) for order in sorted(orders)]),
        F.col("order").cast("int"),
    )
    broadcast_df = features.where(F.col("level") > cutoff).select(
        "order", "feature", F.explode("gains").alias("lang", "gain")
    )
    entries = broadcast_df.toArrow()
    entries_by_order = {
        order: entries.filter(pc.equal(entries["order"], order)) for order in orders
    }
    frequencies = {
        order: _build_frequency_index(rows, languages)
        for order, rows in entries_by_order.items()
        if rows
    }
    joined_orders = orders[: max(map(orders.index, cutoffs), default=-1) + 1]
    return LanguageModel(
        languages,
        features,
        _BroadcastFeatures(len(languages), frequencies, not cutoffs),
        joined_orders,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (its probability among the model's languages) for each input row.

    Predictions depend only on the text, which is never truncated, so ids may be null or duplicated. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the model is empty. Ties, such as for an
    unseen script, resolve to the alphabetically first language. Empty input produces empty output.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    schema = "has_letter BOOLEAN, totals ARRAY<DOUBLE>, rare ARRAY<STRING>"
    scored = expand_document_fields(
        docs, map_text_column(docs, model.common.score_texts, schema)
    )
    if model.common.is_whole:
        return _select_predictions(scored, model.languages)

    with workspace(docs.sparkSession, "language-id") as persist:
        scored = persist(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_words = scored.select("row", F.explode("rare").alias("word"))
        word_scores = _score_rare_words(
            persist(rare_words.select("word").distinct()), model, persist
        )
        score_sums = F.array(
            *(F.sum(F.col("scores")[index]) for index in range(len(model.languages)))
        )
        rare_totals = (
            lookup_join(rare_words, word_scores, "word", "inner")
            .groupBy("row")
            .agg(score_sums.alias("added"))
        )
        totals = F.coalesce(
            F.zip_with("totals", "added", lambda common, rare: common + rare), "totals"
        )
        return materialize(
            _select_predictions(
                scored.join(rare_totals, "row", "left").withColumn("totals", totals),
                model.languages,
            )
        )


def _score_rare_words(
    words: DataFrame, model: LanguageModel, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``scores`` for each distinct ``word``, with one join per order until the remaining orders are broadcast."""
    mean_gains = F.array(
        *(
            F.avg(F.zeroifnull(F.try_element_at("gains", F.lit(lang))))
            for lang in model.languages
        )
    )
    scored_dfs = []
    for order in model.joined_orders:
        # Key by the word's hash to avoid shuffling a long word once for each of its n-grams.
        words = words.withColumn("word_hash", F.xxhash64("word"))
        word_features = map_batches(
            words, partial(_explode_features, order), "word_hash LONG, feature LONG"
        )
        matched_features = lookup_join(
            word_features,
            model.features.where(F.col("order") == order),
            "feature",
            "inner",
        )
        word_scores = matched_features.groupBy("word_hash").agg(
            mean_gains.alias("scores")
        )
        joined = persist(words.join(word_scores, "word_hash", "left").drop("word_hash"))
        scored_dfs.append(joined.where(F.isnotnull("scores")))
        words = joined.where(F.isnull("scores")).select("word")
    return union_all(
        [
            *scored_dfs,
            map_batches(
                words, model.common.score_words, "word STRING, scores ARRAY<DOUBLE>"
            ),
        ]
    )


def _select_predictions(scored: DataFrame, languages: list[str]) -> DataFrame:
    def softmax_denominator(max_total: Column) -> Column:
        return F.aggregate(
            "totals", F.lit(0.0), lambda acc, total: acc + F.exp(total - max_total)
        )

    language = F.element_at(
        F.lit(languages), F.array_position("totals", F.array_max("totals")).cast("int")
    )
    return scored.select(
        "doc_id",
        F.when(F.col("has_letter"), language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), 1 / let(F.array_max("totals"), softmax_denominator))
        .otherwise(0.0)
        .alias("score"),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return Ragged.of_lengths(
        matrix.astype(np.float64).ravel(), np.full(*matrix.shape)
    ).to_arrow()


def _orders(max_ngram_size: int) -> list[int]:
    return [_WORD_ORDER, *range(max_ngram_size, 0, -1)]


def _hash_features(words: pa.StringArray, order: int) -> Ragged:
    """Hash each word or its n-grams. For orders above 1, words are padded with a space to mark their boundaries."""
    padding = " " if order > 1 else ""
    data, word_starts = utf8_buffers(
        pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    )
    if order == _WORD_ORDER:
        return Ragged(
            hash_spans(data, word_starts[:-1], word_starts[1:]),
            np.arange(len(words) + 1),
        )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, word_starts)
    ngram_starts = Ragged.ranges(
        word_bounds[:-1], np.maximum(np.diff(word_bounds) - order + 1, 0)
    )
    return ngram_starts.holding(
        hash_spans(
            data,
            char_offsets[ngram_starts.values],
            char_offsets[ngram_starts.values + order],
        )
    )


def _explode_features(order: int, batch: pa.RecordBatch) -> dict:
    features = _hash_features(batch["word"], order)
    return {
        "word_hash": batch["word_hash"].take(features.owners),
        "feature": features.values.view(np.int64),
    }


def _count_words(batch: pa.RecordBatch) -> dict:
    words = Words.of_letters(batch["text"])
    langs = batch["lang"].dictionary_encode()
    encoded = words.strings().dictionary_encode()
    lang_count = len(langs.dictionary)
    pair_ids = (
        encoded.indices.to_numpy().astype(np.int64) * lang_count
        + langs.indices.to_numpy()[words.by_text.owners]
    )
    pair_ids, counts = np.unique(pair_ids, return_counts=True)
    word_ids, lang_ids = np.divmod(pair_ids, lang_count)
    return {
        "lang": langs.dictionary.take(lang_ids),
        "word": encoded.dictionary.take(word_ids),
        "count": counts,
    }


def _count_features(max_ngram_size: int, batch: pa.RecordBatch) -> dict:
    langs = batch["lang"].dictionary_encode()
    parts = []
    for lang in range(len(langs.dictionary)):
        rows = batch.filter(pc.equal(langs.indices, lang))
        for order in _orders(max_ngram_size):
            features = _hash_features(rows["word"], order)
            hashes, inverse = np.unique(
                features.values.view(np.int64), return_inverse=True
            )
            counts = np.bincount(
                inverse, rows["count"].to_numpy()[features.owners]
            ).astype(np.int64)
            parts.append(np.stack(np.broadcast_arrays(lang, order, hashes, counts)))
    lang, order, hashes, counts = np.hstack(parts)
    return {
        "lang": langs.dictionary.take(lang),
        "order": order,
        "feature": hashes,
        "count": counts,
    }


def _compute_smoothing_floors(counts: DataFrame) -> DataFrame:
    """Compute the pseudo-count for unseen features per language and order: 1/4 of the order's minimum frequency."""
    stats = counts.groupBy(*_LANG_ORDER_KEY).agg(
        F.sum("count").alias("total"), F.min("count").alias("least")
    )
    min_frequency = F.min(F.col("least") / F.col("total")).over(
        Window.partitionBy("order")
    )
    return stats.select(
        *_LANG_ORDER_KEY, (min_frequency / 4 * F.col("total")).alias("floor")
    )


def _compute_broadcast_cutoffs(features: DataFrame, max_entries: int) -> dict[int, int]:
    """Return the level a feature must exceed to be broadcast, for each order with more than ``max_entries`` entries."""
    level_counts = features.groupBy("order", "level").agg(F.sum(F.size("gains")))
    running_totals, cutoffs = Counter(), {}
    for order, level, entry_count in sorted(level_counts.collect(), reverse=True):
        running_totals[order] += entry_count
        if running_totals[order] > max_entries:
            cutoffs.setdefault(order, level)
    return cutoffs


def _build_frequency_index(table: pa.Table, languages: list[str]) -> _FrequencyIndex:
    features = table["feature"].to_numpy().view(np.uint64)
    hashes, lengths = np.unique(features, return_counts=True)
    entries = Ragged.of_lengths(np.argsort(features).astype(np.int32), lengths)
    lang_ids = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    return _FrequencyIndex(hashes, entries, lang_ids, table["gain"].to_numpy())

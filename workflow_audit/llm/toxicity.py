"""Toxicity scoring based on clauses matched by a weighted finite-state grammar (``clause_grammar``).

Two components are learned from labels. The first is the lexicon: which words and stems are insults in this corpus, in
any language, and a confidence for each insult or harm verb. The second is the calibration that maps a text's matched
clause weight, both total and length-normalised, to a probability. Muted matches are excluded from calibration because
they are rare in labelled data, and only increase the odds slightly.

The table of learned cues grows with the corpus, so only a bounded number of top-ranked cues are sent to the workers.
Words that match none of those are joined against the full table, so the limit does not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workflow_audit.llm.clause_grammar import CLAUSE_BOUNDARIES, ClauseGrammar, Symbol
from workflow_audit.llm.clause_marks import (
    PUNCTUATION_TO_SYMBOL,
    tokenize_with_punctuation,
)
from workflow_audit.llm.jaccard_join import near_duplicate_groups
from workflow_audit.llm.linking import PersistFn
from workflow_audit.llm.logistic import fit_logistic, sigmoid
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.toxic_words import SEED_WORDS
from workflow_audit.llm.words import Words
from workflow_audit.llm.workers import (
    map_batches,
    expand_document_fields,
    struct_of,
    map_text_column,
    sanitize_text,
)
from workflow_audit.operators.keyed import union_all
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize, workspace

# A cue is either a whole word or a stem of one of these lengths followed by "*".
_STEM_LENGTHS = range(3, 9)
# Minimum ratio of a learned cue's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 10
# Shingle size and similarity threshold for grouping near-duplicate toxic texts into a family, which is counted once.
_SHINGLE_WORDS, _FAMILY_SIMILARITY = 5, 0.5
# Toxic pseudo-count for seed words. Learned cues are instead smoothed with one observation at the base rate.
_SEED_PSEUDO_COUNT = 2
# Ascending sort key for learned cue precedence: strongest evidence first, with ties going to the most specific cue.
_PRECEDENCE_COLUMNS = ["minus_evidence", "is_stem", "minus_length", "cue"]

# Logistic regression coefficients: intercept, log total clause weight, and log clause weight per 100 words.
_DEFAULT_COEFFICIENTS = np.array([-4.0, 2.0, 2.0])
_MIN_WORDS = 20
_GRID_RESOLUTION = 16
_VERBS = (Symbol.HARM, Symbol.PERISH)
_TRIGGERS = (Symbol.INSULT, *_VERBS)
_QUOTE_SYMBOLS = (Symbol.OPEN, Symbol.CLOSE, Symbol.BREAK)


@dataclass(frozen=True)
class Lexicon:
    """Cues in precedence order, each with its grammar symbol and a confidence (``trust``) from 0 to 1."""

    cues: pa.StringArray
    symbols: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[str, tuple[Symbol, float]]) -> Lexicon:
        symbols, confidences = zip(*entries.values(), (Symbol.WORD, 0.0))
        return cls(
            pa.array(list(entries), pa.string()),
            np.array(symbols, np.int8),
            np.array(confidences),
        )

    def followed_by(self, learned_cues: pa.Table) -> Lexicon:
        """Return a new lexicon with the learned cues sorted by precedence and appended as insults."""
        learned_cues = learned_cues.sort_by(
            [(name, "ascending") for name in _PRECEDENCE_COLUMNS]
        )
        return Lexicon(
            pa.concat_arrays(
                [self.cues, *learned_cues["cue"].cast(pa.string()).chunks]
            ),
            np.insert(self.symbols, -1, np.full(len(learned_cues), Symbol.INSULT)),
            np.insert(self.trust, -1, learned_cues["trust"].to_numpy()),
        )

    def entries(self, words: Words) -> np.ndarray:
        """Return the index of each word's first matching cue, or ``len(cues)`` (the plain-word entry) if none match."""
        encoded = words.strings().dictionary_encode()
        cue_indices = (
            pc.index_in(cues, self.cues) for cues in _generate_cues(encoded.dictionary)
        )
        return (
            pc.min_element_wise(*cue_indices)
            .fill_null(len(self.cues))
            .take(encoded.indices)
            .to_numpy()
        )


class Clauses(NamedTuple):
    """Clauses that contain a trigger, with the text index, trigger lexicon indices and match weights of each."""

    texts: np.ndarray
    triggers: Ragged
    asserted: np.ndarray
    muted: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over matched clauses, with coefficients ``odds`` and background toxicity rate ``unexplained``.

    If ``lexicon`` holds only the top-ranked learned cues, ``all_cues`` is the full materialized table. ``score`` and
    ``measure`` use only the lexicon; ``score_toxicity`` also looks up the remaining cues.
    """

    lexicon: Lexicon
    grammar: ClauseGrammar
    odds: np.ndarray
    unexplained: float = 0.0
    all_cues: DataFrame | None = None

    def score(self, texts: pa.Array) -> pa.StructArray:
        clause_counts, features, muted_weight = self.measure(texts)
        scores = 1 - (1 - self.unexplained) * sigmoid(
            -features @ self.odds - np.log1p(muted_weight)
        )
        return struct_of(score=scores, n_clauses=clause_counts)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matched clause count, feature vector and muted match weight of each text."""
        words = tokenize_with_punctuation(texts)
        clauses = self.clauses(words)
        confidence = np.maximum.reduceat(
            self.lexicon.trust[clauses.triggers.values], clauses.triggers.bounds[:-1]
        )
        total_weight = np.bincount(
            clauses.texts, confidence * clauses.asserted, len(texts)
        )
        muted_weight = np.bincount(
            clauses.texts, confidence * clauses.muted, len(texts)
        )
        density = 100 * total_weight / np.maximum(words.by_text.lengths, _MIN_WORDS)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
        )
        is_match = confidence * (clauses.asserted + clauses.muted) > 0
        return (
            np.bincount(clauses.texts[is_match], minlength=len(texts)),
            features,
            muted_weight,
        )

    def clauses(self, words: Words) -> Clauses:
        entries = self.lexicon.entries(words)
        symbols = self.lexicon.symbols[entries]
        # Every text ends with a line feed, so clauses and quotations never cross text boundaries.
        clauses = Ragged(
            words.by_text.values,
            np.append(0, np.flatnonzero(np.isin(symbols, CLAUSE_BOUNDARIES)) + 1),
        )

        # A match requires a trigger, so for clauses without one the grammar only needs the quote-related symbols.
        triggers = np.flatnonzero(np.isin(symbols, _TRIGGERS))
        clause_ids, offsets = np.unique(
            np.searchsorted(clauses.bounds, triggers, "right") - 1, return_index=True
        )
        candidates = clauses.take(clause_ids)
        positions = np.union1d(
            candidates.values, np.flatnonzero(np.isin(symbols, _QUOTE_SYMBOLS))
        )
        weights = self.grammar.match_weights(symbols[positions])[
            np.searchsorted(positions, candidates.values)
        ]
        asserted, muted = (
            np.bincount(candidates.owners, weights * mask, len(candidates))
            for mask in (weights >= 1, weights < 1)
        )
        text_indices = (
            np.searchsorted(words.by_text.bounds, triggers[offsets], "right") - 1
        )
        return Clauses(
            text_indices,
            Ragged(entries[triggers], np.append(offsets, len(triggers))),
            asserted,
            muted,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Symbol] = SEED_WORDS,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` appears in ``labels`` with a ``toxic`` value of 0 or 1.

    The model retains every learned cue, but only the ``max_cues`` most significant are sent to the workers. Null ids
    and null labels are ignored. Exact duplicates count once, as does each family of toxic near-duplicates, and a
    document with conflicting labels is treated as toxic. If either class has no labelled texts, the returned model
    uses the grammar with the seed words and default coefficients.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("long")
    ).where(F.col("toxic").isin(0, 1))
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    seeds = {
        word: (symbol, 1.0)
        for word, symbol in (PUNCTUATION_TO_SYMBOL | dict(seed_words)).items()
    }
    model = ToxicityModel(Lexicon.of(seeds), ClauseGrammar(), _DEFAULT_COEFFICIENTS)
    with workspace(docs.sparkSession, "toxicity") as persist:
        doc_labels = persist(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = persist(
            bloom_join(texts, doc_labels, ["doc_id"]).drop("doc_id").distinct()
        )
        word_stats = persist(
            _count_word_occurrences(examples, persist)
            .groupBy("word")
            .agg(*_label_count_aggs(), *_family_range_aggs())
        )
        toxic_count, clean_count, vocab_size = word_stats.agg(
            *_label_count_aggs(), F.count("*")
        ).head()
        if not toxic_count or not clean_count:
            return model

        base_rate = toxic_count / (toxic_count + clean_count)
        confidence_col = _compute_confidence(
            F.col("toxic") + _SEED_PSEUDO_COUNT, F.col("clean"), base_rate
        )
        # Most uses of harm verbs are benign, so their confidence is estimated only from texts where the clause matches.
        insults = word_stats.where(
            F.col("word").isin(
                [word for word in seeds if seeds[word][0] is Symbol.INSULT]
            )
        )
        verbs = map_batches(
            examples,
            partial(_extract_matched_verbs, model),
            "word STRING, toxic LONG, clean LONG",
        )
        seed_stats = union_all(
            [insults, verbs.groupBy("word").agg(*_label_count_aggs())]
        )
        for word, confidence in seed_stats.select("word", confidence_col).collect():
            seeds[word] = seeds[word][0], confidence
        learned_cues = _learn_cues(word_stats, base_rate, math.log(vocab_size), persist)
        learned_cues = persist(learned_cues.where(~F.col("cue").isin(list(seeds))))
        lexicon = Lexicon.of(seeds).followed_by(
            learned_cues.orderBy(*_PRECEDENCE_COLUMNS).limit(max_cues).toArrow()
        )
        all_cues = (
            materialize(learned_cues) if learned_cues.count() > max_cues else None
        )
        return _calibrate_model(
            replace(model, lexicon=lexicon, all_cues=all_cues), examples, persist
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``n_clauses`` (the number of matched clauses) for each input row.

    Scores depend only on the text, which is never truncated, so ids may be null or duplicated. Texts without a match,
    including null and empty texts, get the model's base score. Empty input produces empty output.
    """
    fields = "score DOUBLE, n_clauses LONG"
    if model.all_cues is None:
        return expand_document_fields(docs, map_text_column(docs, model.score, fields))
    texts = docs.select("doc_id", sanitize_text())
    schema = StructType([texts.schema[0], *StructType.fromDDL(fields)])
    return _map_with_model(texts, model, _score_batch, schema, materialize)


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> dict:
    score, n_clauses = model.score(batch["text"]).flatten()
    return {"doc_id": batch["doc_id"], "score": score, "n_clauses": n_clauses}


def _map_with_model(
    df: DataFrame,
    model: ToxicityModel,
    batch_fn: Callable[..., dict],
    schema: StructType | str,
    persist: PersistFn,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch, with a model whose lexicon has the top cue for every word in its ``text``."""
    if model.all_cues is None:
        return map_batches(df, partial(batch_fn, model), schema)
    # Hash collisions are safe: colliding texts share their cues, which does not change any word's top cue.
    df = df.withColumn("text_hash", F.xxhash64("text"))
    unknown_words = map_batches(
        df,
        partial(_extract_unknown_words, model.lexicon),
        "text_hash LONG, word STRING",
    )
    matched_cues = bloom_join(
        unknown_words.select("text_hash", _explode_cues()), model.all_cues, ["cue"]
    )
    cues_by_text = persist(
        matched_cues.groupBy("text_hash").agg(
            F.collect_set(F.struct(*_PRECEDENCE_COLUMNS, "trust")).alias("cues")
        )
    )
    joined = bloom_join(df, cues_by_text, ["text_hash"], "left")
    return map_batches(
        joined,
        partial(_compute_with_joined_cues, batch_fn, replace(model, all_cues=None)),
        schema,
    )


def _extract_unknown_words(lexicon: Lexicon, batch: pa.RecordBatch) -> dict:
    words = Words.of_letters(batch["text"])
    encoded = words.strings().dictionary_encode()
    unknown_ids = words.by_text.holding(encoded.indices.to_numpy()).where(
        lexicon.entries(words) == len(lexicon.cues)
    )
    distinct_ids = unknown_ids.distinct()
    return {
        "text_hash": batch["text_hash"].take(distinct_ids.owners),
        "word": encoded.dictionary.take(distinct_ids.values),
    }


def _compute_with_joined_cues(
    batch_fn: Callable[..., dict], model: ToxicityModel, batch: pa.RecordBatch
) -> dict:
    cues = pa.Table.from_struct_array(batch["cues"].flatten())
    return batch_fn(replace(model, lexicon=model.lexicon.followed_by(cues)), batch)


def _extract_matched_verbs(model: ToxicityModel, batch: pa.RecordBatch) -> dict:
    """Return one row per distinct (text, harm verb) pair where the verb occurs in an asserted match."""
    clauses = model.clauses(tokenize_with_punctuation(batch["text"]))
    lexicon = model.lexicon
    entries = clauses.triggers.values
    clause_ids = clauses.triggers.owners
    is_asserted_verb = np.isin(lexicon.symbols[entries], _VERBS) & (
        clauses.asserted[clause_ids] > 0
    )
    text_indices, verbs = np.unique(
        [clauses.texts[clause_ids[is_asserted_verb]], entries[is_asserted_verb]], axis=1
    )
    toxic = batch["toxic"].to_numpy()[text_indices]
    return {"word": lexicon.cues.take(verbs), "toxic": toxic, "clean": 1 - toxic}


def _generate_cues(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the words plus one array of stems per stem length, with nulls where a word is too short."""
    stems_by_length = {
        n: pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in _STEM_LENGTHS
    }
    lengths = pc.utf8_length(words)
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stems, None)
            for n, stems in stems_by_length.items()
        ),
    ]


def _explode_cues() -> Column:
    """Explode ``word`` into one row for the word itself and one for each of its stems."""
    stems = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    cue_count = 1 + F.greatest(F.length("word") - _STEM_LENGTHS.start + 1, F.lit(0))
    return F.explode(F.slice(F.array("word", *stems), 1, cue_count)).alias("cue")


def _label_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _family_range_aggs() -> list[Column]:
    return [
        F.min("first_family").alias("first_family"),
        F.max("last_family").alias("last_family"),
    ]


def _compute_confidence(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Rescale the fraction of toxic occurrences from [``base_rate``, 1] to [0, 1], clipping at 0."""
    return F.greatest(
        F.lit(0.0), (toxic / (toxic + clean) - base_rate) / (1 - base_rate)
    )


def _count_word_occurrences(examples: DataFrame, persist: PersistFn) -> DataFrame:
    """Count each word once per clean text and once per family of toxic near-duplicates that contains it."""
    clean_counts = map_batches(
        examples.where("toxic = 0"), _count_clean_occurrences, "word STRING, clean LONG"
    )
    toxic_texts = persist(
        examples.where("toxic = 1").select(F.xxhash64("text").alias("doc_id"), "text")
    )
    family_members = toxic_texts.join(
        near_duplicate_groups(toxic_texts, _SHINGLE_WORDS, _FAMILY_SIMILARITY), "doc_id"
    )
    family_words = map_batches(
        family_members, _extract_family_words, "family LONG, word STRING"
    ).distinct()
    toxic_counts = family_words.selectExpr(
        "word", "1L AS toxic", "family AS first_family", "family AS last_family"
    )
    return union_all([toxic_counts, clean_counts]).fillna(0, ["toxic", "clean"])


def _extract_family_words(batch: pa.RecordBatch) -> dict:
    vocabulary, word_ids = _extract_distinct_words(batch["text"])
    return {
        "family": batch["component_id"].take(word_ids.owners),
        "word": vocabulary.take(word_ids.values),
    }


def _count_clean_occurrences(batch: pa.RecordBatch) -> dict:
    """Return the document frequency of each word in a batch of clean texts."""
    vocabulary, word_ids = _extract_distinct_words(batch["text"])
    return {
        "word": vocabulary,
        "clean": np.bincount(word_ids.values, minlength=len(vocabulary)),
    }


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.StringArray, Ragged]:
    words = Words.of_letters(texts)
    encoded = words.strings().dictionary_encode()
    return (
        encoded.dictionary,
        words.by_text.holding(encoded.indices.to_numpy()).distinct(),
    )


def _learn_cues(
    word_stats: DataFrame,
    base_rate: float,
    min_log_likelihood_ratio: float,
    persist: PersistFn,
) -> DataFrame:
    """Return the significant cues with their precedence and ``trust``, counting all occurrences regardless of context.

    A stem must not match benign words based on evidence from an insult that has a better cue. Each cue is therefore
    retested on only the words for which it ranks first, and those must occur in at least two families. If it fails,
    the words fall back to their next cue, so a word that is significant on its own is never dropped with its stem.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (toxic + clean) / rate))
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    has_min_lift = toxic / base_rate >= _MIN_LIFT * clean / (1 - base_rate)
    is_significant = has_min_lift & (log_likelihood_ratio >= min_log_likelihood_ratio)
    entry = F.struct(
        (-log_likelihood_ratio).alias("minus_evidence"),
        F.col("cue").endswith("*").alias("is_stem"),
        (-F.length("cue")).alias("minus_length"),
        "cue",
        _compute_confidence(toxic + base_rate, clean + 1 - base_rate, base_rate).alias(
            "trust"
        ),
    )
    cues = word_stats.select("*", _explode_cues())
    candidates = persist(
        cues.groupBy("cue")
        .agg(*_label_count_aggs())
        .where(is_significant)
        .select("cue", entry.alias("entry"))
    )
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("entries")
    words = (
        bloom_join(cues, candidates, ["cue"])
        .groupBy(*word_stats.columns)
        .agg(sorted_entries)
    )
    is_valid = (is_significant & (F.col("first_family") < F.col("last_family"))).alias(
        "stands"
    )
    while True:
        words = persist(
            words.select(
                *word_stats.columns, "entries", F.get("entries", 0).alias("entry")
            )
        )
        retested_cues = persist(
            words.groupBy("entry")
            .agg(*_label_count_aggs(), *_family_range_aggs())
            .select("entry", is_valid)
        )
        if retested_cues.where("NOT stands").isEmpty():
            return retested_cues.select("entry.*")
        remaining = F.when(F.col("stands"), F.col("entries")).otherwise(
            F.slice("entries", 2, F.size("entries"))
        )
        words = (
            words.join(retested_cues, "entry")
            .withColumn("entries", remaining)
            .where(F.size("entries") > 0)
        )


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, persist: PersistFn
) -> ToxicityModel:
    """Fit on log-scale features binned to ``1 / _GRID_RESOLUTION``, so the histogram is small for any corpus size."""
    cells = _map_with_model(
        examples, model, _assign_grid_cells, "cell ARRAY<LONG>, toxic LONG", persist
    )
    histogram = (
        cells.groupBy("cell")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .toArrow()
    )
    features = (
        Ragged.from_arrow(histogram["cell"]).values.reshape(len(histogram), -1)
        / _GRID_RESOLUTION
    )
    order = np.lexsort(features.T)
    features = features[order]
    toxic_counts = histogram["toxic"].to_numpy()[order]
    text_counts = histogram["texts"].to_numpy()[order]

    # Toxic texts with no match are grammar false negatives, so they set the background rate, not the match weights.
    unmatched = ~features[:, 1:].any(axis=1)
    columns = Ragged.ranges(0, np.full(*features.shape))
    coefficients = fit_logistic(
        columns,
        features.ravel(),
        toxic_counts * ~unmatched,
        text_counts,
        model.odds,
        penalty=0.1,
    )
    return replace(
        model,
        odds=coefficients,
        unexplained=toxic_counts[unmatched].sum() / (text_counts[unmatched].sum() + 1),
    )


def _assign_grid_cells(model: ToxicityModel, batch: pa.RecordBatch) -> dict:
    cells = np.rint(model.measure(batch["text"])[1] * _GRID_RESOLUTION).astype(np.int64)
    return {
        "cell": Ragged.of_lengths(cells.ravel(), np.full(*cells.shape)).to_arrow(),
        "toxic": batch["toxic"],
    }

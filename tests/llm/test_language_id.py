"""Test language identification against a reference implementation and on held-out data. The languages are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
)
from workflow_audit.llm import queries
from workflow_audit.llm.language_id import fit_language_model, identify_languages

SYLLABLES = {
    "aa": "ka to mi ra é".split(),
    "bb": "ka to sch ung ö".split(),
    "cc": "да не ко ra".split(),
}


def generate_language_rows(
    seed: int, docs_per_lang: int, num_words: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, random_prose(rng, num_words, SYLLABLES[lang]), lang)
        for n in range(docs_per_lang)
        for lang in SYLLABLES
    ]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[n : n + order] for n in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_scores(train_rows: list[tuple], texts: list[str]) -> list[np.ndarray]:
    counts = defaultdict(Counter)
    for _, text, lang in train_rows:
        for word in regex.findall(r"\pL+", text.lower()):
            for order in range(5):
                counts[order, lang].update(features(word, order))
    probs = {
        key: {feature: n / counter.total() for feature, n in counter.items()}
        for key, counter in counts.items()
    }
    floor_probs = [
        min(min(probs[order, lang].values()) for lang in SYLLABLES) / 4
        for order in range(5)
    ]

    def score_word(word: str) -> np.ndarray:
        for order in (0, 4, 3, 2, 1):
            tables = [probs[order, lang] for lang in SYLLABLES]
            if known_features := [
                feature
                for feature in features(word, order)
                if any(feature in table for table in tables)
            ]:
                return np.mean(
                    [
                        [math.log(table.get(f, floor_probs[order])) for table in tables]
                        for f in known_features
                    ],
                    axis=0,
                )
        return np.zeros(len(SYLLABLES))

    return [
        sum(map(score_word, regex.findall(r"\pL+", text.lower()))) for text in texts
    ]


def predict_languages(spark, texts, model) -> list:
    return (
        identify_languages(create_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(
    scope="module",
    params=[400_000, 60, 0],
    ids=["broadcast", "partly_joined", "joined"],
)
def model(request, spark):
    train_df = create_documents_df(
        spark,
        [*generate_language_rows(1, 3, 40), (1, None, "aa"), (2, "unlabelled", None)],
        "lang",
    )
    fitted_model = fit_language_model(train_df, max_entries=request.param)
    assert fitted_model.common.is_whole == (request.param == 400_000)
    return fitted_model


def test_all_backoff_levels_match_reference(spark, model):
    texts = [text for _, text, _ in generate_language_rows(2, 20, 2)] + [
        "ka",
        "xschx",
        "xungx to",
        "xöx",
        "xéx ra",
        "qqq",
    ]
    texts += ["xöx xöx", *generate_language_rows(1, 3, 40)[0][1].split()]
    for prediction, scores in zip(
        predict_languages(spark, texts, model),
        reference_scores(generate_language_rows(1, 3, 40), texts),
        strict=True,
    ):
        assert prediction["lang_pred"] == list(SYLLABLES)[scores.argmax()]
        assert prediction["score"] == pytest.approx(
            1 / np.exp(scores - scores.max()).sum(), abs=1e-5
        )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, edge_case_rows()), model
    ).collect()
    expected_undetermined = [
        (doc_id, "und", 0.0)
        for doc_id, text in edge_case_rows()
        if not regex.search(r"\pL", text or "")
    ]

    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert to_multiset(
        row for row in predictions if row.lang_pred not in SYLLABLES
    ) == to_multiset(expected_undetermined)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_broadcast_model_respects_max_entries(spark):
    model = fit_language_model(
        create_documents_df(spark, generate_language_rows(3, 30, 200), "lang"),
        max_entries=90,
    )
    _, texts, languages = zip(*generate_language_rows(4, 30, 10))

    assert all(len(table.gains) <= 90 for table in model.common.frequencies.values())
    assert [row.lang_pred for row in predict_languages(spark, texts, model)] == list(
        languages
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_documents_df(spark, [], "lang"))
    assert to_multiset(
        identify_languages(create_documents_df(spark, [(1, "word")]), model)
    ) == {(1, "und", 0.0): 1}
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions_df.where("held_out").agg(F.count("*"), F.avg(is_correct)).head()
    )
    assert 200 < count < 300 and accuracy > 0.98

"""Tests for the weakly supervised quality classifier."""

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain_quality
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
    run_sql,
    random_words,
    split_words,
)
from workflow_audit.llm import queries
from workflow_audit.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from workflow_audit.llm.weak_labels import LabelModel

# Synthetic text corruptions used to generate low-quality test documents.
JUNK_GENERATORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(f"#{word}$" for word in words),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
    lambda words: "\n".join([" ".join(words[:5])] * 25),
]
# These samples are also synthetic.
UNSPACED_JUNK = [
    "a" * 70_000,
    base64.b64encode(random.Random(0).randbytes(3750)).decode(),
    "漢" * 5000,
    "好极了。" * 900,
]
SHORT_OR_UNSPACED_PROSE = [
    "Short but fine.",
    "The meeting was moved to Tuesday because the hall is being painted this week.",
    "清晨的小镇十分安静，河边的老人正在修补渔网。孩子们背着书包走过石桥，远处传来学校的钟声。"
    "集市上摆满了新鲜的蔬菜和水果，商贩们热情地招呼着每一位客人。到了傍晚，人们回到家中，一边吃饭一边谈论白天发生的事情。",
    "图书馆位于城市的中心，每天都有许多学生来这里读书。\n管理员说，今年新买的书比去年多了一倍。\n周末还会举办讲座。",
]


def generate_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fourth document is junk."""
    rng = random.Random(seed)
    texts = (
        (
            random_prose(rng, rng.randint(30, 200))
            if n % 4
            else rng.choice(JUNK_GENERATORS)(random_words(rng, 80))
        )
        for n in range(n_rows)
    )
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        create_documents_df(spark, generate_labelled_rows(1, 400) + edge_case_rows()),
        sample_size=250,
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert np.allclose(
        label_model.accuracies, accuracies, atol=0.02
    ) and label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.mean((label_model.posterior(votes) > 0.5) == (true_labels > 0)) > np.mean(
        (votes.sum(axis=1) >= 0) == (true_labels > 0)
    )


def test_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    rows = [*generate_labelled_rows(2, 200), (201, "Short but fine.")]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, model)

    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        row for row in rows if row[0] % 4
    )


def test_scores_every_edge_case_row(spark, model):
    scored_df = score_quality(create_documents_df(spark, edge_case_rows()), model)
    blank_doc_ids = [
        (doc_id,) for doc_id, text in edge_case_rows() if not split_words(text)
    ]

    assert to_multiset(scored_df, "doc_id") == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert to_multiset(
        scored_df.where("score = 0 AND NOT keep"), "doc_id"
    ) == to_multiset(blank_doc_ids)
    assert to_multiset(scored_df.where("doc_id IN (9007, 9050)"), "keep") == {
        (True,): 3
    }
    assert to_multiset(scored_df.where("doc_id = 9006"), "keep") == {(False,): 1}


def test_drops_unseen_unspaced_junk_and_keeps_short_or_unspaced_prose(
    spark, model, sample_dir
):
    docs_df = create_documents_df(
        spark, enumerate(UNSPACED_JUNK + SHORT_OR_UNSPACED_PROSE)
    )
    for fitted_model in (
        model,
        fit_quality_model(queries.read_table(spark, sample_dir, "documents")),
    ):
        assert to_multiset(
            drop_low_quality(docs_df, fitted_model), "text"
        ) == to_multiset(zip(SHORT_OR_UNSPACED_PROSE))


def test_query_matches_reference_votes_em_fit_and_scores(spark, sample_dir, tmp_path):
    texts = [
        text
        for (text,) in run_sql("SELECT text FROM documents", sample_dir, "documents")
    ]
    texts += (
        [text for _, text in edge_case_rows()] + UNSPACED_JUNK + SHORT_OR_UNSPACED_PROSE
    )
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fitted_model = fit_quality_model(
        queries.read_table(spark, str(tmp_path), "documents")
    )

    votes = list(map(plain_quality.votes, texts))
    good_prior, accuracies = plain_quality.fit_label_model(votes)
    assert [
        fitted_model.labels.good_share,
        *fitted_model.labels.accuracies,
    ] == pytest.approx([good_prior, *accuracies])
    expected_scores = [
        plain_quality.score(
            *text_and_votes, good_prior, accuracies, fitted_model.weights
        )
        for text_and_votes in zip(texts, votes)
    ]
    actual = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-6)


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_quality_model(
        create_documents_df(
            spark, edge_case_rows() + generate_labelled_rows(1, 400)
        ).coalesce(1),
        sample_size=250,
    )
    assert np.array_equal(refitted_model.weights, model.weights)


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], ["Too short to judge."], [random_prose(random.Random(1), 90)]],
)
def test_drops_only_blank_texts_from_clean_corpus(spark, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    assert to_multiset(
        drop_low_quality(docs_df, fit_quality_model(docs_df)), "text"
    ) == to_multiset(zip(filter(None, texts)))


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    labelled_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.06

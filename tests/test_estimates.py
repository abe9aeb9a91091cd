"""Test that sketches stay within their error bounds and that models beat a random baseline on held-out data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    pr_record,
    pr_url,
    repo,
    search_page,
    sighting,
)
from tests.support.plain_audit import FILE_KEY
from workflow_audit.operators import sketches
from workflow_audit.plans import estimates


def area_under_roc(rows: list[dict], score_col: str) -> float:
    positives, negatives = (
        [row[score_col] for row in rows if row["label"] == label] for label in (1, 0)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def assert_frequent_versions(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[:2] for row in actual
    }
    for name, version, estimate, total_usages in actual:
        assert exact_counts[name, version] >= 0.0025 * total and total_usages == total
        assert estimate == pytest.approx(
            exact_counts[name, version], abs=0.0025 * total
        )


@pytest.mark.parametrize("sketches_per_merge", [2, sketches.SKETCHES_PER_MERGE])
def test_finds_frequent_versions_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", sketches_per_merge)
    row_id = F.col("id")
    version = (
        F.when(row_id % 3 == 0, "v1@x")
        .when(row_id % 600 < 5, "v2")
        .when(row_id % 600 == 5, "v3")
    )
    usages_df = spark.range(300_000).select(
        F.lit("a/b").alias("action_name"),
        version.otherwise(row_id.cast("string")).alias("action_version"),
    )
    assert_frequent_versions(
        collect_sorted_tuples(sketches.find_frequent_versions(usages_df)),
        Counter(collect_sorted_tuples(usages_df)),
    )


@pytest.mark.parametrize(
    ("query", "score", "at_least"),
    [
        (estimates.merge_likelihood, "merge_probability", 0.65),
        (estimates.workflow_pr_classifier, "workflow_probability", 0.75),
    ],
)
class TestModels:
    def test_holdout_scores_meet_auc_threshold_and_are_deterministic(
        self, spark, sample_dir, query, score, at_least
    ):
        scored_df = query(spark, sample_dir)
        assert area_under_roc(collect_dicts(scored_df), score) >= at_least
        assert collect_sorted_tuples(query(spark, sample_dir)) == collect_sorted_tuples(
            scored_df
        )

    def test_edge_case_rows_get_valid_probabilities(
        self, spark, odd_dir, query, score, at_least
    ):
        probabilities = [
            probability
            for (probability,) in collect_sorted_tuples(query(spark, odd_dir), score)
        ]
        assert probabilities and all(
            0 <= probability <= 1 for probability in probabilities
        )


def test_future_outcomes_do_not_leak_into_merge_probabilities(spark, land):
    rng = Random(4)
    names = [f"a/r{i}" for i in range(60)]
    outcomes = [
        "merged" if i + rng.randint(-9, 9) < 30 else "closed" for i in range(60)
    ]
    historical_prs = [
        pr_record(i, name, status=outcomes[i]) for i, name in enumerate(names)
    ]
    recent_prs = [pr_record(100 + i, name, 2, hour=900) for i, name in enumerate(names)]
    pages = [
        search_page(
            1, *(repo(name, stargazers_count=i + 1) for i, name in enumerate(names))
        )
    ]
    before_outcomes_df = estimates.merge_likelihood(
        spark, land(repo_search_pages=pages, pr_records=historical_prs + recent_prs)
    )

    checks = [
        (i, timestamp_at(999), pr_url(name, 2), i > 30, "closed")
        for i, name in enumerate(names)
    ]
    after_outcomes_df = estimates.merge_likelihood(spark, land(pr_status_checks=checks))

    probabilities = dict(
        collect_sorted_tuples(after_outcomes_df, "repo_full_name", "merge_probability")
    )
    assert probabilities == dict(
        collect_sorted_tuples(before_outcomes_df, "repo_full_name", "merge_probability")
    )
    assert probabilities["a/r0"] > 0.5 > probabilities["a/r59"]


def test_model_trained_on_single_class_predicts_smoothed_base_rate(spark, land):
    pr_snapshots = [
        sighting(1, "a/a", 1, "Bump x"),
        sighting(2, "a/a", 2, None, author=None),
    ]
    pr_snapshots += [sighting(3, "a/a", 3, "x", hour=999)]
    landing = land(
        pull_requests=pr_snapshots,
        pull_request_files=[("a/a", 1, CI_WORKFLOW_PATH), ("a/a", 3, None)],
    )
    scored_df = estimates.workflow_pr_classifier(spark, landing)
    assert collect_sorted_tuples(scored_df) == [
        ("a/a", 2, None, 0.666667),
        ("a/a", 3, 0, 0.666667),
    ]

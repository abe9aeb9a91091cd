"""Tests that reviewer answers determine which drafts are stored and that no repository is reviewed twice."""

from dataclasses import replace

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    marketplace_feeds,
    repo,
    search_page,
    sighting,
    workflow,
)
from workflow_audit import Audit, Mode, cli
from workflow_audit.jobs import catalogs, proposing, scanning
from workflow_audit.operators import proposals
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables

ANSWERS = [
    ("a/yes", "y"),
    ("a/yes", "Y"),
    ("a/no", "yes"),
    ("a/torn", "Y"),
    ("a/torn", None),
    ("a/blocked", "Y"),
]
REPO_NAMES = ["a/yes", "a/no", "a/torn", "a/blocked", "a/silent", "a/closed"]


def test_review_stores_only_accepted_drafts_exactly_once(
    spark, land, store, tmp_path, monkeypatch
):
    landing_dir = land(
        repo_search_pages=[search_page(1, *map(repo, REPO_NAMES))],
        repo_files=[
            (name, CI_WORKFLOW_PATH, workflow("acme/cache@v1")) for name in REPO_NAMES
        ]
        + [("a/yes", ".github/pull_request_template.md", "# Summary\n- [ ] Read")],
        pull_requests=[
            sighting(1, "a/blocked", 1, "Bump acme/cache"),
            sighting(2, "a/no", 1, "Tidy"),
        ],
        pull_request_files=[
            ("a/blocked", 1, CI_WORKFLOW_PATH),
            ("a/no", 1, CI_WORKFLOW_PATH),
            ("a/no", 1, ".github/workflows/b.yml"),
        ],
        pr_exclusions=[("a/closed", None)],
        **marketplace_feeds({"acme/cache": "v2.0.0"}),
    )
    audit = Audit(spark, landing_dir, replace(EXAMPLE_SETTINGS, store_dir=store.root))
    for job in (
        catalogs.load_repos,
        catalogs.load_actions,
        scanning.scan_checkouts,
        scanning.flag_outdated,
    ):
        job(audit, store)
    answers_df = spark.createDataFrame(ANSWERS, "repo_full_name STRING, answer STRING")

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(proposals, "reviews", raise_interrupted)
        proposing.review(audit, audit.store, answers_df, Mode.UPGRADE)
    assert not store.is_loaded(tables.PROPOSALS) and not store.is_loaded(
        tables.EXCLUSIONS
    )

    result = proposing.review(audit, audit.store, answers_df, Mode.UPGRADE)
    expected_body = "# Summary\n\nThis PR updates outdated GitHub Action versions.\n\n"
    expected_body += f"- Updated `acme/cache` from `v1` to `v2.0.0` in `{CI_WORKFLOW_PATH}`\n\n- [ ] Read"
    assert result.counts["declined"] == 3
    assert collect_sorted_tuples(
        result.rows,
        "repo_full_name",
        "prs_to_review",
        "reason",
        "uses_template",
        "final_body",
    ) == [
        ("a/no", 1, "declined", False, None),
        ("a/silent", 0, "declined", False, None),
        ("a/torn", 0, "declined", False, None),
        ("a/yes", 0, "created", True, expected_body),
    ]

    answers_df.selectExpr("repo_full_name", "'Y' AS answer").write.parquet(
        f"{tmp_path}/answers"
    )
    assert (
        cli.main(
            f"review --answers {tmp_path}/answers --landing {landing_dir} --store {store.root}".split()
        )
        == 0
    )
    assert collect_sorted_tuples(
        store.read(tables.PROPOSALS), "repo_full_name", "text"
    ) == [("a/yes", expected_body)]
    patched_by_repo = dict(
        collect_sorted_tuples(
            store.read(tables.PATCHED_FILES), "repo_full_name", "new_content"
        )
    )
    assert patched_by_repo["a/yes"] == workflow("acme/cache@v2.0.0")
    non_declined_reasons = {
        "a/yes": "created",
        "a/blocked": "blocked",
        "a/closed": None,
    }
    assert (
        dict(collect_sorted_tuples(store.read(tables.EXCLUSIONS)))
        == dict.fromkeys(REPO_NAMES, "declined") | non_declined_reasons
    )

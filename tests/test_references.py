"""Tests for each type of broken reference, alongside similar references that are valid or cannot be verified."""

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    marketplace_feeds,
    repo,
    search_page,
    fake_sha,
    tag_page,
    workflow,
)
from workflow_audit.plans import reports

EXPECTED_PROBLEMS = {
    "acme/cache": "malformed",
    "../up": "malformed",
    "docker://alpine:3": None,
    "./.github/workflows/ci.yml": None,
    "./.github/workflows/gone.yml/": "missing_workflow",
    "./.github/workflows/folder.yml": "missing_workflow",
    "a/unsearched/.github/workflows/unreadable.yml@main": None,
    "a/unsearched/.github/workflows/gone.yaml@main": "missing_workflow",
    "a/unfetched/.github/workflows/ci.yml@main": None,
    "./.github/actions/build//": None,
    "./.github/actions": "missing_action",
    "./.github/actions/Build": "missing_action",
    "./.github/actions/theirs": "missing_action",
    "./.github/other.yml": None,
    "./tools/build": None,
    "./": None,
    "acme/cache@v1": None,
    "acme/cache@1": "unknown_tag",
    "acme/cache/save@v1.2": "unknown_tag",
    "acme/cache@V7": None,
    "acme/cache@v7-beta": None,
    "acme/gappy@v7": None,
    "acme/untagged@v7": None,
}


def test_reports_only_confirmed_broken_references(spark, land):
    files = [
        ("a/app", CI_WORKFLOW_PATH, workflow(*EXPECTED_PROBLEMS)),
        ("a/app", ".github/actions/build/action.yaml", None),
        ("a/app", ".github/workflows/folder.yml/action.yml", ""),
        ("a/other", CI_WORKFLOW_PATH, workflow("./.github/actions/theirs")),
        ("a/other", ".github/actions/theirs/action.yml", ""),
        ("a/unsearched", ".github/workflows/unreadable.yml", None),
    ]
    landing_dir = land(
        repo_search_pages=[search_page(1, repo("a/app"), repo("a/other"))],
        repo_files=files * 2,
        tag_responses=[
            tag_page(1, "acme/cache", {"v1": fake_sha(1)}),
            tag_page(2, "acme/gappy", {"v1": fake_sha(2)}, page=2),
        ],
        **marketplace_feeds(
            dict.fromkeys(["acme/cache", "acme/gappy", "acme/untagged"], "v1")
        ),
    )

    actual = collect_sorted_tuples(
        reports.broken_references(spark, landing_dir),
        "repo_full_name",
        "action_raw",
        "problem",
    )
    assert actual == sorted(
        ("a/app", reference, problem)
        for reference, problem in EXPECTED_PROBLEMS.items()
        if problem
    )

"""Tests that rescanning patched files reports counts per rewrite variant without parsing any content twice."""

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
from workflow_audit.operators import scan
from workflow_audit.plans import changes


def test_original_and_distinct_patched_contents_are_parsed_once(
    spark, land, monkeypatch
):
    contents = {
        "a/plain": workflow("acme/cache@v1", "./own"),
        "a/mixed": workflow("acme/cache@v1", "acme/cache@v1.1"),
    }
    landing_dir = land(
        repo_search_pages=[search_page(1, *map(repo, contents))],
        repo_files=[
            (name, CI_WORKFLOW_PATH, content) for name, content in contents.items()
        ],
        tag_responses=[
            tag_page(1, "acme/cache", {"v1": fake_sha(1), "v1.1": fake_sha(2)})
        ],
        **marketplace_feeds({"acme/cache": "v2"}),
    )
    original_parse, parsed_dfs = scan.with_outline, []
    monkeypatch.setattr(
        scan, "with_outline", lambda df: parsed_dfs.append(df) or original_parse(df)
    )

    assert collect_sorted_tuples(
        changes.rewrite_verification(spark, landing_dir).drop("file_path")
    ) == [
        ("pin_files", "a/mixed", True, 2, 2, 2, 0, 0),
        ("pin_files", "a/plain", True, 2, 2, 1, 0, 0),
        ("pin_files_substring", "a/mixed", True, 2, 2, 2, 0, 0),
        ("pin_files_substring", "a/plain", True, 2, 2, 1, 0, 0),
        ("upgrade_files", "a/mixed", True, 2, 2, 2, 0, 0),
        ("upgrade_files", "a/plain", True, 2, 2, 1, 0, 0),
        ("upgrade_files_substring", "a/mixed", True, 2, 2, 2, 0, 1),
        ("upgrade_files_substring", "a/plain", True, 2, 2, 1, 0, 0),
    ]
    assert [df.count() for df in parsed_dfs] == [2, 6]

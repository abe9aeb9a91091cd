"""Tests that caching outlines by content hash avoids reparsing, and that caching and eviction do not change results."""

import json
from dataclasses import replace

import pytest

from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    repo,
    search_page,
    workflow,
)
from workflow_audit import Audit, Store, cli
from workflow_audit.jobs import catalogs, ingest, scanning
from workflow_audit.operators import scan
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables
from workflow_audit.sources.landing import FEED_SCHEMAS
from workflow_audit.streaming import snapshots

REUSE_SETTINGS = replace(EXAMPLE_SETTINGS, reuse_outlines=True)
OLD = workflow("x/y@v1")
NEW = workflow("x/y@v2")
SHARED = workflow("x/z@v1")


@pytest.fixture
def parsed(monkeypatch) -> list[str]:
    """Record the file contents passed to the parser."""
    parsed_contents = []
    original_with_outline = scan.with_outline

    def spy_with_outline(files_df):
        parsed_contents.extend(
            row.content for row in files_df.select("content").collect()
        )
        return original_with_outline(files_df)

    monkeypatch.setattr(scan, "with_outline", spy_with_outline)
    return parsed_contents


@pytest.mark.parametrize("stream", [snapshots.follow_usages, snapshots.raise_alerts])
def test_outline_cache_does_not_change_stream_output(spark, odd_dir, store, stream):
    expected = collect_dicts(
        stream(Audit(spark, odd_dir, EXAMPLE_SETTINGS), Store.scratch(spark))
    )
    assert expected
    assert_same_rows(stream(Audit(spark, odd_dir, REUSE_SETTINGS), store), expected)


def test_stream_reparses_content_only_after_cache_eviction(spark, land, store, parsed):
    def run_stream_and_get_parsed(*rows: tuple) -> list[str]:
        parsed.clear()
        snapshots.follow_usages(
            Audit(spark, land(repo_snapshots=list(rows)), REUSE_SETTINGS), store
        )
        return sorted(parsed)

    def make_snapshot(snapshot_id: int, content: str) -> tuple:
        return (
            snapshot_id,
            timestamp_at(snapshot_id),
            "a/a",
            [(CI_WORKFLOW_PATH, content), ("shared.yml", SHARED)],
        )

    assert run_stream_and_get_parsed(
        make_snapshot(1, OLD), (9, timestamp_at(1), "a/b", [(CI_WORKFLOW_PATH, SHARED)])
    ) == [OLD, SHARED]
    assert run_stream_and_get_parsed(make_snapshot(2, NEW)) == [NEW]
    assert scanning.prune_outlines(
        Audit(spark, land(), REUSE_SETTINGS), store
    ).counts == {"kept": 2, "forgotten": 1}
    assert run_stream_and_get_parsed(make_snapshot(3, OLD)) == [OLD]
    usages = collect_sorted_tuples(
        store.read(tables.LIVE_USAGES), "snapshot_id", "action_raw"
    )
    assert usages == [(3, "x/y@v1"), (3, "x/z@v1"), (9, "x/z@v1")]


def test_prune_outlines_cli_evicts_stale_outlines_of_refetched_checkouts(
    spark, store, tmp_path, capsys
):
    audit = Audit(
        spark, tmp_path / "landing", replace(EXAMPLE_SETTINGS, store_dir=store.root)
    )

    def ingest_rows(feed: str, *rows: tuple) -> None:
        ingest.ingest_delivery(
            {feed: spark.createDataFrame(rows, FEED_SCHEMAS[feed]).coalesce(1)},
            audit.landing,
        )

    def ingest_and_count_parsed(content: str) -> int:
        ingest_rows(
            "repo_files",
            ("a/a", CI_WORKFLOW_PATH, content),
            ("a/a", "unreadable.yml", None),
        )
        return scanning.scan_changes(audit.reopened(), store).counts["parsed"]

    ingest_rows("repo_search_pages", search_page(1, repo("a/a")))
    catalogs.load_repos(audit, store)
    assert [ingest_and_count_parsed(OLD), ingest_and_count_parsed(NEW)] == [2, 1]
    assert (
        cli.main(
            f"prune-outlines --landing {audit.landing.root} --store {store.root}".split()
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "kept": 2,
        "forgotten": 1,
    }
    assert ingest_and_count_parsed(OLD) == 1
    assert collect_sorted_tuples(store.read(tables.USAGES), "action_raw") == [
        ("x/y@v1",)
    ]

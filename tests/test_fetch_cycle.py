"""Tests for processing successive deliveries against one store, including interruptions and retries."""

import json
from dataclasses import replace

import pytest

from tests.support import feeds
from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    marketplace_feeds,
    repo,
    search_page,
    tag_page,
    workflow,
)
from workflow_audit import Audit, MissingInput, Mode, cli
from workflow_audit.jobs import cycle, ingest, proposing, scanning
from workflow_audit.operators import checkouts
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables
from workflow_audit.sources.landing import FEED_SCHEMAS, LandingReader

STALE = workflow("acme/cache@v1")
CURRENT = workflow("acme/cache@v2")
FIRST_DELIVERY = marketplace_feeds({"acme/cache": "v2.0.0"}) | {
    "repo_search_pages": [
        search_page(1, *map(repo, ["a/kept", "a/mended", "a/emptied", "a/late"]))
    ],
    "repo_files": [
        ("a/kept", CI_WORKFLOW_PATH, STALE),
        ("a/mended", "old.yml", STALE),
        ("a/emptied", CI_WORKFLOW_PATH, STALE),
    ],
}
SECOND_DELIVERY = {
    "repo_search_pages": [search_page(2, repo("a/new"), hour=1)],
    "repo_files": [
        ("a/late", CI_WORKFLOW_PATH, STALE),
        ("a/mended", "loose.yml", STALE),
    ],
    "repo_snapshots": [
        (
            1,
            timestamp_at(2),
            "a/mended",
            [
                (CI_WORKFLOW_PATH, STALE),
                None,
                (None, ""),
                ("README.md", None),
                (CI_WORKFLOW_PATH, CURRENT),
            ],
        ),
        (2, timestamp_at(1), "a/mended", [("older.yml", STALE)]),
        (3, timestamp_at(1), "a/emptied", []),
    ],
}


def create_feed_dfs(spark, **rows: list[tuple]) -> dict:
    return {
        feed: spark.createDataFrame(feed_rows, FEED_SCHEMAS[feed]).coalesce(1)
        for feed, feed_rows in rows.items()
    }


def test_retrying_interrupted_delivery_ingests_it_once(
    spark, store, tmp_path, monkeypatch
):
    audit = Audit(
        spark, tmp_path / "landing", replace(EXAMPLE_SETTINGS, store_dir=store.root)
    )
    first_delivery = ingest.read_delivery(
        LandingReader(spark, feeds.write_feeds(tmp_path / "first", **FIRST_DELIVERY))
    )
    second_delivery = ingest.read_delivery(
        LandingReader(spark, feeds.write_feeds(tmp_path / "second", **SECOND_DELIVERY))
    )
    first_result = cycle.process_delivery(audit, first_delivery)
    initial_usages = collect_sorted_tuples(store.read(tables.USAGES))

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scanning, "flag_outdated", raise_interrupted)
        cycle.process_delivery(audit, second_delivery)
    assert collect_sorted_tuples(store.read(tables.USAGES)) == initial_usages
    assert collect_sorted_tuples(store.read(tables.FETCH_LIST), "repo_full_name") == [
        ("a/late",)
    ]

    second_result = cycle.process_delivery(audit, second_delivery)
    assert collect_sorted_tuples(
        audit.landing.read("repo_search_pages"), "page_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(audit.landing.read("repo_files")) == [
        ("a/kept", CI_WORKFLOW_PATH, STALE),
        ("a/late", CI_WORKFLOW_PATH, STALE),
        ("a/mended", CI_WORKFLOW_PATH, CURRENT),
        ("a/mended", "README.md", None),
    ]
    assert collect_sorted_tuples(store.read(tables.FETCH_LIST), "repo_full_name") == [
        ("a/emptied",),
        ("a/new",),
    ]
    assert collect_sorted_tuples(
        checkouts.compare_deliveries(first_result.rows, second_result.rows)
    ) == [
        ("a/emptied", "replaced", 0, True, 1, 0),
        ("a/kept", "kept", 1, False, 1, 1),
        ("a/late", "added", 1, False, 0, 1),
        ("a/mended", "replaced", 2, False, 1, 0),
        ("a/new", "none", 0, True, 0, 0),
    ]


def test_take_delivery_cli_requires_known_release_but_no_checkout(
    spark, store, tmp_path, capsys
):
    def run_take_delivery(source_name: str, **rows) -> int:
        path_args = f"--source {feeds.write_feeds(tmp_path / source_name, **rows)} --landing {tmp_path}/landing --store {store.root}"
        return cli.main(f"take-delivery {path_args} --run-time 2026-02-19".split())

    assert (
        run_take_delivery(
            "search", repo_search_pages=FIRST_DELIVERY["repo_search_pages"]
        )
        == 2
    )
    assert "No action has a known release" in capsys.readouterr().err
    assert store.table_names() == []

    assert (
        run_take_delivery("marketplace", **marketplace_feeds({"acme/cache": "v2.0.0"}))
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["plan.to_fetch"] == 4


def test_incremental_scan_parses_only_new_content_and_matches_full_scan(
    spark, store, tmp_path
):
    audit = Audit(
        spark, tmp_path / "landing", replace(EXAMPLE_SETTINGS, store_dir=store.root)
    )

    def process_and_verify(**rows) -> tuple:
        counts = cycle.process_delivery(audit, create_feed_dfs(spark, **rows)).counts
        full_audit = Audit(spark, audit.landing.root, EXAMPLE_SETTINGS)
        assert collect_sorted_tuples(audit.findings) == collect_sorted_tuples(
            full_audit.findings, *tables.FINDINGS.columns
        )
        assert collect_sorted_tuples(audit.usages) == collect_sorted_tuples(
            full_audit.usages
        )
        return counts["scan.repos"], counts["scan.files"], counts["scan.parsed"]

    uncataloged_files = [
        ("b/later", CI_WORKFLOW_PATH, workflow("x/y@v1")),
        ("b/later", "unreadable.yml", None),
    ]
    assert process_and_verify(
        **FIRST_DELIVERY
        | {"repo_files": FIRST_DELIVERY["repo_files"] * 2 + uncataloged_files}
    ) == (3, 3, 1)
    assert process_and_verify(
        repo_files=[
            ("a/mended", CI_WORKFLOW_PATH, CURRENT),
            ("a/mended", "old.yml", STALE),
        ]
    ) == (1, 2, 1)
    ingest.ingest_delivery(
        create_feed_dfs(spark, repo_snapshots=[(1, timestamp_at(1), "a/emptied", [])]),
        audit.landing,
    )
    assert process_and_verify(
        repo_search_pages=[
            search_page(2, repo("b/later"), repo("a/kept", fork=True), hour=1)
        ]
    ) == (3, 2, 2)
    assert process_and_verify(repo_search_pages=[]) == (0, 0, 0)
    scanning.scan_checkouts(audit.reopened(), store)
    assert process_and_verify(repo_files=[("a/mended", CI_WORKFLOW_PATH, STALE)]) == (
        2,
        3,
        0,
    )


def test_deliveries_provide_all_inputs_for_pin_proposals(spark, store, tmp_path):
    audit = Audit(
        spark, tmp_path / "landing", replace(EXAMPLE_SETTINGS, store_dir=store.root)
    )
    cycle.process_delivery(
        audit,
        create_feed_dfs(
            spark,
            **FIRST_DELIVERY,
            pull_requests=[],
            pull_request_files=[("a/kept", 1, None)],
        ),
    )
    assert collect_sorted_tuples(
        store.read(tables.TAG_LOOKUPS), "action_name", "responded"
    ) == [("acme/cache", False)]
    with pytest.raises(MissingInput, match="action_tags"):
        proposing.propose(audit.reopened(), store, Mode.PIN)

    pages = [
        tag_page(1, "acme/cache", {"v0": "KEPT", "v1": "OLD"}),
        tag_page(2, "acme/cache", {"v1": "NEW"}, hour=1),
    ]
    for delivered_pages in (pages[:1], pages):
        delivery = create_feed_dfs(
            spark,
            tag_responses=delivered_pages,
            pull_request_files=[("a/kept", 1, None)],
        )
        counts = cycle.process_delivery(audit, delivery).counts
        assert (
            counts["ingest.tag_responses"],
            counts["ingest.pull_request_files"],
        ) == (1, 0)

    assert collect_sorted_tuples(audit.tags, "tag", "commit_sha") == [
        ("v0", "KEPT"),
        ("v1", "NEW"),
    ]
    assert store.read(tables.TAG_LOOKUPS).isEmpty()
    assert proposing.propose(audit.reopened(), store, Mode.PIN).counts["proposals"] == 3
    assert set(
        collect_sorted_tuples(store.read(tables.PATCHED_FILES), "new_content")
    ) == {(workflow("acme/cache@NEW #v1"),)}

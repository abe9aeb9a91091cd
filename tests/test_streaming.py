"""Tests that streams produce the same tables regardless of batching, arrival order, replays and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import odd_landing
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    repo,
    search_page,
    sighting,
    tag_page,
    workflow,
)
from workflow_audit import Audit, Store
from workflow_audit.operators import scan
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables
from workflow_audit.streaming import catalogs, pull_requests, snapshots
from workflow_audit.streaming.runner import TriggerConfig

STREAMED_FEEDS = {
    snapshots.follow_usages: ["repo_snapshots"],
    snapshots.raise_alerts: ["repo_snapshots"],
    catalogs.follow_tags: ["tag_responses"],
    catalogs.follow_eligible_repos: ["repo_search_pages"],
    pull_requests.follow_statuses: ["pr_status_checks"],
    pull_requests.count_daily_checks: ["pr_status_checks"],
    pull_requests.follow_blocked_repos: ["pull_requests", "pull_request_files"],
}


class FailAfterCommit(Store):
    """A store that fails after committing a batch but before the stream checkpoints it, forcing a replay."""

    def _commit(self, changes):
        super()._commit(changes)
        raise InterruptedError


@pytest.fixture
def deliver(spark, land, store):
    """Return a function that writes rows to the landing zone and runs a stream over all available input."""
    return lambda stream, **feeds: stream(
        Audit(spark, land(**feeds), EXAMPLE_SETTINGS), store
    )


@pytest.mark.parametrize("stream", STREAMED_FEEDS)
def test_output_is_independent_of_batching_restarts_and_replays(
    spark, odd_dir, land, store, stream
):
    feeds = odd_landing.generate_feeds(seed=1)

    def slice_feeds(offset: int) -> dict[str, list[tuple]]:
        return {feed: feeds[feed][offset::3] for feed in STREAMED_FEEDS[stream]}

    with pytest.raises(StreamingQueryException):
        stream(
            Audit(spark, land(**feeds | slice_feeds(0)), EXAMPLE_SETTINGS),
            FailAfterCommit(spark, store.root),
        )
    land(**slice_feeds(1))
    incremental_df = stream(
        Audit(spark, land(**slice_feeds(2)), EXAMPLE_SETTINGS),
        store,
        TriggerConfig(files_per_batch=1),
    )

    full_load_df = stream(Audit(spark, odd_dir, EXAMPLE_SETTINGS), Store.scratch(spark))
    order_dependent_columns = (
        ["snapshot_id"] if stream is snapshots.raise_alerts else []
    )
    assert_same_rows(
        incremental_df.drop(*order_dependent_columns), collect_dicts(full_load_df)
    )


def test_interval_trigger_keeps_processing_new_files(spark, land, store):
    def wait_for_commit(commit_sha: str) -> None:
        deadline = time.monotonic() + 120
        while collect_sorted_tuples(store.read(tables.LIVE_TAGS), "commit_sha") != [
            (commit_sha,)
        ]:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    audit = Audit(
        spark, land(tag_responses=[tag_page(1, "x/y", {"v1": "old"})]), EXAMPLE_SETTINGS
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            catalogs.follow_tags,
            audit,
            store.reopened(),
            TriggerConfig(interval="200 milliseconds"),
        )
        try:
            wait_for_commit("old")
            land(tag_responses=[tag_page(2, "x/y", {"v1": "new"})])
            wait_for_commit("new")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "has_moved") == [(True,)]


def test_empty_snapshot_clears_repository_and_late_snapshot_is_not_parsed(
    deliver, monkeypatch
):
    files = [(CI_WORKFLOW_PATH, workflow("x/y@v1"))]
    initial_df = deliver(
        snapshots.follow_usages,
        repo_snapshots=[
            (1, timestamp_at(1), "a/a", files),
            (2, timestamp_at(1), "a/b", files),
        ],
    )
    assert collect_sorted_tuples(initial_df, "repo_full_name", "snapshot_id") == [
        ("a/a", 1),
        ("a/b", 2),
    ]

    deliver(snapshots.follow_usages, repo_snapshots=[(3, timestamp_at(3), "a/a", [])])
    monkeypatch.delattr(scan, "with_outline")
    final_df = deliver(
        snapshots.follow_usages, repo_snapshots=[(4, timestamp_at(2), "a/a", files)]
    )
    assert collect_sorted_tuples(final_df, "repo_full_name", "snapshot_id") == [
        ("a/b", 2)
    ]


def test_small_batches_do_not_rewrite_initial_load(spark, land, deliver, store):
    def make_snapshot(snapshot_id: int, repo_id: int) -> tuple:
        return (
            snapshot_id,
            timestamp_at(snapshot_id),
            f"a/{repo_id}",
            [(CI_WORKFLOW_PATH, workflow(f"x/y@v{snapshot_id}"))][: snapshot_id % 7],
        )

    initial_files = set(
        deliver(
            snapshots.follow_usages,
            repo_snapshots=[make_snapshot(n, n) for n in range(3000)],
        ).inputFiles()
    )
    for batch_id in range(40):
        landing_dir = land(
            repo_snapshots=[
                make_snapshot(4000 + 2 * batch_id + n, batch_id * n) for n in range(2)
            ]
        )
    usages_df = snapshots.follow_usages(
        Audit(spark, landing_dir, EXAMPLE_SETTINGS),
        store,
        TriggerConfig(files_per_batch=1),
    )

    total_rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.root).glob("live_usages/*/*/*.parquet")
    )
    assert initial_files < set(usages_df.inputFiles()) and total_rows_written < 3000
    assert_same_rows(
        usages_df,
        collect_dicts(
            snapshots.follow_usages(
                Audit(spark, landing_dir, EXAMPLE_SETTINGS), Store.scratch(spark)
            )
        ),
    )


def test_archived_repository_stays_ineligible_after_late_page(deliver, store):
    stream = catalogs.follow_eligible_repos
    assert (
        deliver(
            stream, repo_search_pages=[search_page(1, repo("a/a"), repo("a/b"))]
        ).count()
        == 2
    )

    deliver(
        stream,
        repo_search_pages=[
            search_page(2, repo("a/a", archived=True), repo("a/b", fork=None), hour=9)
        ],
    )
    after_late_page_df = deliver(
        stream, repo_search_pages=[search_page(3, repo("a/a"), hour=5)]
    )
    assert collect_sorted_tuples(after_late_page_df, "repo_full_name") == [("a/b",)]
    assert collect_sorted_tuples(
        store.read(tables.LIVE_QUARANTINE), "record_id", "position", "reason"
    ) == [(2, 2, "fork")]


def test_blocked_repos_handle_out_of_order_pull_request_events(deliver):
    def get_blocking_prs(**feeds) -> list[tuple]:
        return collect_sorted_tuples(
            deliver(pull_requests.follow_blocked_repos, **feeds), "upgrade_pr"
        )

    assert (
        get_blocking_prs(
            pull_request_files=[("a/a", 1, CI_WORKFLOW_PATH)],
            pull_requests=[sighting(1, "a/a", 2, "Bump x")],
        )
        == []
    )
    assert get_blocking_prs(
        pull_request_files=[("a/a", 2, CI_WORKFLOW_PATH)],
        pull_requests=[sighting(2, "a/a", 1, "Bump y")],
    ) == [(1,)]
    assert get_blocking_prs(
        pull_requests=[sighting(3, "a/a", 1, "Bump y", state="closed", hour=9)]
    ) == [(2,)]
    late_and_retitled_prs = [
        sighting(4, "a/a", 1, "Bump y", hour=5),
        sighting(5, "a/a", 2, "Tidy", hour=1),
    ]
    assert get_blocking_prs(pull_requests=late_and_retitled_prs) == []

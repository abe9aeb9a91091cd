"""Tests that rebasing edits onto fresh checkouts preserves maintainer changes and drops superseded edits."""

from dataclasses import replace

import pytest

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
from workflow_audit import Audit, Mode, cli
from workflow_audit.jobs import catalogs, proposing, scanning
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables

OUTDATED_WORKFLOW = workflow("acme/cache@v1")
SHIFTED_WORKFLOW = "# new\n" + workflow(
    "acme/lint@v1", "'acme/cache/save@v1'", "acme/cache@v1.1", "acme/cache@v1 # why"
)
FRESH_CHECKOUTS = {
    "a/broken": [(CI_WORKFLOW_PATH, "jobs: [")],
    "a/emptied": [],
    "a/mended": [
        (CI_WORKFLOW_PATH, OUTDATED_WORKFLOW),
        (CI_WORKFLOW_PATH, workflow("acme/cache@v2")),
        ("new.yml", OUTDATED_WORKFLOW),
    ],
    "a/moved": [None, (CI_WORKFLOW_PATH, SHIFTED_WORKFLOW)],
    "a/same": [(CI_WORKFLOW_PATH, OUTDATED_WORKFLOW)],
    "a/unreadable": [(CI_WORKFLOW_PATH, None)],
}
REPO_NAMES = [*FRESH_CHECKOUTS, "a/unwatched"]
CLOSED_OUTCOMES = [
    (name, "unchanged")
    for name in ("a/broken", "a/emptied", "a/mended", "a/unreadable")
]


@pytest.fixture
def audit(spark, land, store) -> Audit:
    snapshots = [
        (snapshot_id, timestamp_at(2), *checkout)
        for snapshot_id, checkout in enumerate(FRESH_CHECKOUTS.items())
    ]
    landing_dir = land(
        repo_search_pages=[search_page(1, *map(repo, REPO_NAMES))],
        repo_files=[(name, CI_WORKFLOW_PATH, OUTDATED_WORKFLOW) for name in REPO_NAMES]
        * 2,
        repo_snapshots=[
            *snapshots,
            *snapshots,
            (99, timestamp_at(1), "a/emptied", [(CI_WORKFLOW_PATH, OUTDATED_WORKFLOW)]),
        ],
        tag_responses=[tag_page(1, "acme/cache", {"v1": "SHA", "v1.1": "OTHER"})],
        **marketplace_feeds({"acme/cache": "v2.0.0", "acme/lint": "v3"}),
    )
    audit = Audit(spark, landing_dir, replace(EXAMPLE_SETTINGS, store_dir=store.root))
    load_jobs = catalogs.load_repos, catalogs.load_actions, catalogs.load_tags
    for job in (*load_jobs, scanning.scan_checkouts, scanning.flag_outdated):
        job(audit, store)
    return audit


def test_rebase_pins_only_audited_references_at_current_positions(audit, store):
    assert (
        cli.main(
            f"rebase --mode pin --landing {audit.landing.root} --store {store.root}".split()
        )
        == 0
    )

    pinned_workflow = workflow("acme/cache@SHA #v1")
    rebased_workflow = workflow(
        "acme/lint@v1",
        "'acme/cache/save@SHA' #v1",
        "acme/cache@v1.1",
        "acme/cache@SHA # why #v1",
    )
    assert collect_sorted_tuples(
        store.read(tables.REBASED_FILES).drop("mode", "file_path")
    ) == [
        ("a/broken", "unchanged", 0, None),
        ("a/emptied", "removed", 0, None),
        ("a/mended", "unchanged", 0, None),
        ("a/moved", "rebased", 2, f"# new\n{rebased_workflow}"),
        ("a/same", "clean", 1, pinned_workflow),
        ("a/unreadable", "unchanged", 0, None),
        ("a/unwatched", "clean", 1, pinned_workflow),
    ]
    assert collect_sorted_tuples(store.read(tables.EXCLUSIONS)) == CLOSED_OUTCOMES


def test_rebased_proposal_matches_applied_edits(audit, store):
    drafts_df = proposing.propose(audit, audit.store, Mode.UPGRADE, rebased=True).rows

    assert collect_sorted_tuples(drafts_df, "repo_full_name", "mention_count") == [
        ("a/moved", 2),
        ("a/same", 1),
        ("a/unwatched", 1),
    ]
    patched_by_repo = dict(
        collect_sorted_tuples(
            store.read(tables.PATCHED_FILES), "repo_full_name", "new_content"
        )
    )
    assert patched_by_repo["a/moved"] == SHIFTED_WORKFLOW.replace(
        "@v1'", "@v2.0.0'"
    ).replace("@v1 #", "@v2.0.0 #")
    assert collect_sorted_tuples(store.read(tables.EXCLUSIONS)) == sorted(
        CLOSED_OUTCOMES + [(name, "created") for name in patched_by_repo]
    )
    assert (
        proposing.propose(audit, audit.store, Mode.UPGRADE, rebased=True).counts[
            "handled"
        ]
        == 0
    )

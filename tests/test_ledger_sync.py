"""Tests that appending to, touching or re-ingesting JSON files adds no duplicates to feeds or downstream tables."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import timestamp_at, pr_record, pr_url
from workflow_audit import Audit, cli
from workflow_audit.jobs import ingest, tracking
from workflow_audit.operators.keyed import DuplicateKeyError
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.landing import LandingReader, get_feed_columns

MANUAL_TRACKER_ROW = f"| 2026-01-01 | a/b | [#1]({pr_url('a/b')}) | open | ask again |"
FIRST_DELIVERY = {
    "tracker_lines": [(10, "# Ours"), (20, ""), (40, "")],
    "pr_records": [pr_record(1, "a/a"), pr_record(2, "a/b")],
    "pr_exclusions": [("a/a", None), ("a/x", "declined"), ("a/x", "blocked")],
    "pr_status_checks": [(1, timestamp_at(5), pr_url("a/a"), True, "closed")],
}
SECOND_DELIVERY = {
    "tracker_lines": [
        (30, MANUAL_TRACKER_ROW),
        (10, "# Another text under a known id"),
    ],
    "pr_records": [pr_record(3, "a/c", hour=1), pr_record(1, "a/other")],
    "pr_exclusions": [("a/a", "created"), ("a/y", "unchanged"), ("a/y", "created")],
}


def append(root: Path, **rows: list[tuple]) -> str:
    for feed, records in rows.items():
        (root / feed).mkdir(parents=True, exist_ok=True)
        with open(root / feed / "log 1.jsonl", "a") as file:
            file.writelines(
                json.dumps(dict(zip(get_feed_columns(feed), row)), default=str) + "\n"
                for row in records
            )
    return str(root)


def bump_mtimes(root: Path) -> None:
    for file in root.glob("*/*.jsonl"):
        os.utime(file, (file.stat().st_mtime + 5,) * 2)


@pytest.fixture
def new_audit(spark, tmp_path):
    return lambda name: Audit(
        spark,
        tmp_path / name,
        replace(EXAMPLE_SETTINGS, store_dir=f"{tmp_path}/{name}-store"),
    )


def test_each_line_is_ingested_once_across_file_changes(spark, tmp_path):
    landing = LandingReader(spark, f"{tmp_path}/landing")
    file = tmp_path / "json/pr_status_checks/a+b%20.jsonl"
    file.parent.mkdir(parents=True)

    def write_and_ingest(*lines: str) -> tuple:
        file.write_text("\n".join(lines))
        return tuple(
            ingest.ingest_json(f"{tmp_path}/json", landing)[
                "pr_status_checks"
            ].counts.values()
        )

    check_1, check_2, check_3 = (
        json.dumps({"check_id": check_id}) for check_id in (1, 2, 3)
    )
    # Truncate the last line to simulate a crawler that is still writing the file.
    assert write_and_ingest(check_1, check_1, "junk", check_2[:-1]) == (2, 2)
    assert write_and_ingest(check_1, check_1, "junk", check_2, check_1, check_1) == (
        3,
        0,
    )
    assert write_and_ingest(check_1, check_1, "junk", check_2, check_1, check_1) == (
        0,
        0,
    )
    assert write_and_ingest(check_3, check_2) == (1, 0)
    landed_rows = collect_sorted_tuples(
        landing.read("pr_status_checks", with_run=True), "check_id", "landed_run"
    )
    assert landed_rows == [(1, 1), (1, 1), (1, 2), (1, 2), (2, 2), (3, 4)]

    original_stat = file.stat()
    file.write_text("x" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        ingest.ingest_json(f"{tmp_path}/json", landing)["pr_status_checks"].counts[
            "quarantined"
        ]
        == 0
    )


@pytest.mark.parametrize(
    "job", [tracking.record, tracking.append_tracker, tracking.sync_ledger]
)
def test_incremental_ingest_matches_full_ingest_after_append_interrupt_and_touch(
    new_audit, tmp_path, job
):
    incremental_audit = new_audit("in-use")
    full_audit = new_audit("clean")
    root = tmp_path / "json"
    ingest.ingest_json(append(root, **FIRST_DELIVERY), incremental_audit.landing)
    job(incremental_audit, incremental_audit.store)

    def move_failing_on_pr_records(
        folder: Folder, name: str, new_name: str, original_move=Folder.move
    ) -> None:
        if new_name.startswith("pr_records"):
            raise InterruptedError
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_failing_on_pr_records)
        ingest.ingest_json(append(root, **SECOND_DELIVERY), incremental_audit.landing)
    bump_mtimes(root)
    for audit in (incremental_audit, full_audit):
        ingest.ingest_json(str(root), audit.landing)
        job(audit, audit.store)

    for table in (tables.TRACKER, tables.EXCLUSIONS, tables.PR_LEDGER):
        assert collect_sorted_tuples(
            incremental_audit.store.read(table)
        ) == collect_sorted_tuples(full_audit.store.read(table))
    lines = [
        line
        for _, line in collect_sorted_tuples(
            incremental_audit.store.read(tables.TRACKER)
        )
    ]
    assert lines[:4] == ["# Ours", "", MANUAL_TRACKER_ROW, ""] and [
        line.split()[3] for line in lines[4:]
    ] == ["a/a", "a/c"]
    assert collect_sorted_tuples(incremental_audit.landing.read("pr_exclusions")) == [
        ("a/a", None),
        ("a/x", "declined"),
        ("a/y", "unchanged"),
    ]


def test_duplicate_keys_in_parquet_feeds_keep_first_row(spark, land, store):
    land(
        pr_exclusions=[("a/a", None), ("a/b", "declined"), ("a/b", "blocked")],
        tracker_lines=[(1, "first")],
    )
    landing_dir = land(
        pr_exclusions=[("a/a", "blocked")],
        tracker_lines=[(1, "again")],
        pr_records=FIRST_DELIVERY["pr_records"],
    )
    tracking.record(Audit(spark, landing_dir, EXAMPLE_SETTINGS), store)

    assert collect_sorted_tuples(store.read(tables.EXCLUSIONS)) == [
        ("a/a", None),
        ("a/b", "declined"),
    ]
    assert [
        line[:5] for _, line in collect_sorted_tuples(store.read(tables.TRACKER))
    ] == ["first", "| 202", "| 202"]


def test_imported_tracker_is_not_overwritten_by_landed_lines(
    spark, land, store, tmp_path
):
    tracking.append_tracker(
        Audit(spark, land(tracker_lines=[(1, "landed")]), EXAMPLE_SETTINGS), store
    )
    (tmp_path / "tracker.md").write_text("edited by hand")
    tracking.import_tracker(str(tmp_path / "tracker.md"), store)
    tracking.append_tracker(
        Audit(spark, land(tracker_lines=[(2, "more")]), EXAMPLE_SETTINGS), store
    )
    assert collect_sorted_tuples(store.read(tables.TRACKER)) == [(1, "edited by hand")]


def test_sync_ledger_runs_from_cli_and_rejects_duplicate_keys_in_store(
    spark, store, tmp_path, capsys
):
    source_dir = append(tmp_path / "json", **FIRST_DELIVERY)
    assert (
        cli.main(
            f"sync-ledger --source {source_dir} --landing {tmp_path}/landing --store {store.root}".split()
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["lines"] == 5

    store.append(tables.EXCLUSIONS, store.read(tables.EXCLUSIONS))
    with pytest.raises(DuplicateKeyError, match="exclusions"):
        tracking.sync_ledger(
            Audit(spark, tmp_path / "landing", EXAMPLE_SETTINGS), store
        )

"""Test that generated diffs apply with git and that housekeeping queries return exactly the expected rows."""

import subprocess

import pytest

from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    marketplace_feeds,
    pr_record,
    pr_url,
    repo,
    search_page,
    sighting,
    workflow,
)
from workflow_audit.operators import diffs
from workflow_audit.plans import changes, tracking

STALE = workflow("acme/cache@v1")
CURRENT = workflow("acme/cache@v2")


def apply_with_git(work_dir, originals: dict[str, str], diff: str) -> dict[str, str]:
    for path, content in originals.items():
        (work_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (work_dir / path).write_bytes(content.encode())
    subprocess.run(
        ["git", "apply", "--unidiff-zero"],
        input=diff.encode(),
        cwd=work_dir,
        check=True,
        capture_output=True,
    )
    return {path: (work_dir / path).read_bytes().decode() for path in originals}


def test_diff_escapes_path_and_fails_to_apply_to_modified_file(spark, tmp_path):
    path = 'a "b"\\\t%s.yml'
    old = "x\r\n\ry@1"
    new = "x\r\n\ry@2"
    schema = "repo_full_name STRING, file_path STRING, old_content STRING, edit_count INT, new_content STRING"
    [(diff,)] = collect_sorted_tuples(
        diffs.build_unified_diffs(
            spark.createDataFrame([("a/b", path, old, 1, new)], schema)
        ),
        "diff",
    )

    assert apply_with_git(tmp_path, {path: old}, diff) == {path: new}
    with pytest.raises(subprocess.CalledProcessError):
        apply_with_git(tmp_path, {path: "x\r\n\ry@3"}, diff)


def test_open_pull_requests_are_obsolete_in_archived_and_up_to_date_repositories(
    spark, land
):
    names = [
        "a/archived",
        "a/current",
        "a/merged",
        "a/stale",
        "a/unfetched",
        "a/unread",
        "a/waiting",
    ]
    contents = {
        "a/current": CURRENT,
        "a/merged": CURRENT,
        "a/stale": STALE,
        "a/unread": CURRENT,
    }
    contents["a/waiting"] = workflow("acme/cache@v2", "acme/beta@v1")
    invalid_files = [
        ("a/unread", ".github/workflows/b.yml", None),
        ("a/current", "docs/b.yml", "["),
    ]
    landing = land(
        repo_search_pages=[
            search_page(
                1, *(repo(name, archived=name == "a/archived") for name in names)
            )
        ],
        repo_files=[
            (name, CI_WORKFLOW_PATH, content) for name, content in contents.items()
        ]
        * 2
        + invalid_files,
        pr_records=[
            pr_record(i, name) for i, name in enumerate([*names, "not/catalogued"])
        ],
        pr_status_checks=[(1, timestamp_at(1), pr_url("a/merged"), True, None)],
        **marketplace_feeds({"acme/cache": "v2", "acme/beta": "v3.0.0-beta"}),
    )
    reason_by_repo = dict(
        collect_sorted_tuples(
            tracking.obsolete_pull_requests(spark, landing), "repo_full_name", "reason"
        )
    )
    assert reason_by_repo == {
        "a/archived": "archived",
        "a/current": "up_to_date",
        "a/waiting": "unjudged",
    }


def test_exclusion_lapses_when_repo_is_otherwise_eligible(spark, land):
    reasons = dict.fromkeys(
        ["a/freed", "a/still-blocked", "a/current", "a/contacted", "quenlov/locked"],
        "blocked",
    )
    reasons |= {
        "a/fell-behind": "unchanged",
        "a/declined": "declined",
        "a/unexplained": None,
    }
    names = [*reasons, "a/never-excluded"]
    landing = land(
        repo_search_pages=[search_page(1, *map(repo, names))],
        repo_files=[
            (name, CI_WORKFLOW_PATH, CURRENT if name == "a/current" else STALE)
            for name in names
        ]
        * 2,
        pr_exclusions=list(reasons.items()),
        pr_records=[pr_record(1, "a/contacted")],
        pull_requests=[
            sighting(1, "a/still-blocked", 1, "Bump x"),
            sighting(2, "a/freed", 1, "Bump x", "closed"),
        ],
        pull_request_files=[
            ("a/still-blocked", 1, CI_WORKFLOW_PATH),
            ("a/freed", 1, CI_WORKFLOW_PATH),
        ],
        **marketplace_feeds({"acme/cache": "v2"}),
    )
    lapsed_df = tracking.lapsed_exclusions(spark, landing)
    assert collect_sorted_tuples(lapsed_df) == [
        ("a/fell-behind", "unchanged", 1, 1),
        ("a/freed", "blocked", 1, 1),
    ]

"""Tests for jobs on an isolated store: persisted output, reported counts, input validation, recovery and reruns."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    timestamp_at,
    detail_body,
    marketplace_feeds,
    pr_record,
    pr_url,
    repo,
    search_page,
    sighting,
    tag_page,
    workflow,
)
from workflow_audit import Audit, Method, MissingInput, Mode, Store
from workflow_audit.jobs import catalogs, full_run, proposing, scanning, tracking
from workflow_audit.operators import proposals, tracker
from workflow_audit.operators.keyed import DuplicateKeyError
from workflow_audit.plans import changes
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables, usage_json

OUTDATED_WORKFLOW = workflow("acme/cache@v1")
EXPECTED_OUTCOMES = [
    ("a/archived", "ineligible"),
    ("a/blocked", "blocked"),
    ("a/current", "current"),
    ("a/escaped", "unchanged"),
    ("a/excluded", "excluded"),
    ("a/stale", "proposed"),
    ("a/unfetched", "unfetched"),
]


@pytest.fixture
def open_audit(spark, land, tmp_path):
    """Return a factory that lands additional rows and creates a fresh Audit, simulating a new process."""

    def create_audit(settings=EXAMPLE_SETTINGS, **rows) -> Audit:
        return Audit(
            spark, land(**rows), replace(settings, store_dir=str(tmp_path / "store"))
        )

    return create_audit


@pytest.fixture
def run_job(open_audit):
    def run(job, *args, landed=None, **kwargs):
        audit = open_audit(**landed or {})
        return job(audit, audit.store, *args, **kwargs)

    return run


@pytest.fixture
def one_repo_per_fate(land):
    content_by_repo = dict.fromkeys(
        ["a/archived", "a/blocked", "a/excluded", "a/stale"], OUTDATED_WORKFLOW
    )
    content_by_repo |= {
        "a/current": workflow("acme/cache@v2"),
        "a/escaped": workflow(r'"acme/cache@\x761"'),
    }
    land(
        repo_search_pages=[
            search_page(
                1,
                None,
                *(
                    repo(name, archived=name == "a/archived")
                    for name, _ in EXPECTED_OUTCOMES
                ),
            )
        ],
        repo_files=[
            (name, CI_WORKFLOW_PATH, content)
            for name, content in content_by_repo.items()
        ],
        tag_responses=[tag_page(1, "acme/cache", {"v1": "SHA"})],
        pull_requests=[sighting(1, "a/blocked", 1, "Bump acme/cache")],
        pull_request_files=[("a/blocked", 1, CI_WORKFLOW_PATH)],
        pr_exclusions=[("a/excluded", None)],
        **marketplace_feeds({"acme/cache": "v2.0.0"}),
    )


def read_tracker_markdown(store) -> list[str]:
    part_files = sorted(Path(store.note(tracking.MARKDOWN_NOTE_KEY)).glob("part-*"))
    return "".join(part_file.read_text() for part_file in part_files).splitlines()


def stop(*_, **__):
    raise InterruptedError


def test_load_repos_overwrites_catalog_and_quarantines_raw_values(run_job, store):
    pages = [
        search_page(
            7,
            repo("a/a"),
            repo("a/bad", pushed_at="never"),
            repo("a/top", stargazers_count=99),
        )
    ]
    assert run_job(catalogs.load_repos, landed={"repo_search_pages": pages}).counts == {
        "repos": 2,
        "quarantined": 1,
    }
    [(*metadata, raw_record)] = collect_sorted_tuples(
        store.read(tables.REPO_QUARANTINE)
    )
    assert (
        metadata == ["repo_search", 7, 2, "pushed_at"]
        and '"pushed_at":"never"' in raw_record
    )

    run_job(catalogs.load_repos, limit=1)
    assert collect_sorted_tuples(
        store.read(tables.REPOS), "repo_full_name", "default_branch"
    ) == [("a/top", "main")]


def test_loaded_action_is_read_back_with_major_version(run_job, open_audit):
    run_job(
        catalogs.load_actions,
        landed=marketplace_feeds({"acme/checkout": "v4.0.1", "acme/beta": "v1-rc"}),
    )
    assert collect_sorted_tuples(
        open_audit().versioned_actions, "name", "latest_major_version"
    ) == [("acme/checkout", "v4")]


def test_merge_repos_keeps_repos_missing_from_batch(run_job, open_audit, store):
    run_job(
        catalogs.load_repos,
        landed={
            "repo_search_pages": [search_page(1, *map(repo, ["a/a", "a/b", "a/c"]))]
        },
    )
    new_pages = [search_page(2, repo("a/c", stargazers_count=11), repo("a/d"), hour=1)]
    batch_df = open_audit(repo_search_pages=new_pages).landed_repos.where(
        "repo_full_name <> 'a/a'"
    )

    assert collect_sorted_tuples(
        catalogs.merge_repos(batch_df, store).rows,
        "repo_full_name",
        "change",
        "old_stars",
        "stars",
    ) == [
        ("a/a", "kept", 10, 10),
        ("a/b", "unchanged", 10, 10),
        ("a/c", "updated", 10, 11),
        ("a/d", "inserted", None, 10),
    ]
    merged_rows = collect_sorted_tuples(store.read(tables.REPOS))
    catalogs.merge_repos(batch_df, store)
    assert collect_sorted_tuples(store.read(tables.REPOS)) == merged_rows


def test_load_tags_skips_stored_actions_unless_refreshing(run_job):
    run_job(catalogs.load_actions, landed=marketplace_feeds({"a/a": "v1", "a/b": "v1"}))
    first_result = run_job(
        catalogs.load_tags,
        landed={"tag_responses": [tag_page(1, "a/a", {"v1": "old", "v0": "kept"})]},
    )
    new_pages = [tag_page(2, "a/a", {"v1": "moved"}), tag_page(3, "a/b", {"v1": "new"})]
    second_result = run_job(catalogs.load_tags, landed={"tag_responses": new_pages})

    assert first_result.counts == {"processed": 2, "skipped": 0, "tags": 2}
    assert second_result.counts == {"processed": 1, "skipped": 1, "tags": 1}
    assert collect_sorted_tuples(second_result.rows, "commit_sha") == [
        ("kept",),
        ("new",),
        ("old",),
    ]
    assert collect_sorted_tuples(
        run_job(catalogs.load_tags, refresh=True).rows, "commit_sha"
    ) == [("kept",), ("moved",), ("new",)]


@pytest.mark.parametrize(
    ("job", "options", "first_stage"),
    [
        (catalogs.load_tags, {}, "load-actions"),
        (catalogs.plan_fetch, {}, "load-repos"),
        (scanning.scan_checkouts, {}, "load-repos"),
        (scanning.flag_outdated, {}, "scan"),
        (proposing.propose, {"mode": Mode.UPGRADE}, "flag"),
        (
            proposing.propose,
            {"mode": Mode.PIN, "method": Method.TEXTUAL},
            "flag --method textual",
        ),
        (tracking.refresh_ledger, {}, "record"),
    ],
)
def test_missing_input_error_names_upstream_stage(
    run_job, store, job, options, first_stage
):
    catalogs.init_store(store)
    with pytest.raises(MissingInput, match=f"Run `{first_stage}` first"):
        run_job(job, **options)


def test_plan_fetch_and_scan_raise_on_empty_input(run_job):
    run_job(
        catalogs.load_repos,
        landed={"repo_search_pages": [search_page(1, repo("a/a", fork=True))]},
    )
    for job in (catalogs.plan_fetch, scanning.scan_checkouts):
        with pytest.raises(MissingInput, match="No repository is eligible"):
            run_job(job)

    run_job(
        catalogs.load_repos, landed={"repo_search_pages": [search_page(2, repo("a/b"))]}
    )
    with pytest.raises(MissingInput, match="no checkouts"):
        run_job(scanning.scan_checkouts)


def test_flag_outdated_raises_on_conflicting_usages_for_same_line(
    spark, run_job, store
):
    run_job(catalogs.load_actions, landed=marketplace_feeds({"x/y": "v2"}))
    rows = [
        ("a/b", CI_WORKFLOW_PATH, f"x/y@{version}", "x/y", version, 4)
        for version in ("v1", "v2")
    ]
    store.replace(
        tables.FIRST_LINE_USAGES,
        spark.createDataFrame(rows, tables.FIRST_LINE_USAGES.schema),
    )
    with pytest.raises(DuplicateKeyError):
        run_job(scanning.flag_outdated, Method.TEXTUAL)


@pytest.mark.usefixtures("one_repo_per_fate")
class TestFullRun:
    def test_run_interrupted_in_two_stages_resumes_with_same_result(
        self, open_audit, store, monkeypatch
    ):
        for module, func_name in [(scanning, "scan_checkouts"), (proposals, "drafts")]:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(module, func_name, stop)
                full_run.run_audit(open_audit())
            monkeypatch.setattr(catalogs, "load_repos", stop)
        assert not store.is_loaded(tables.PATCHED_FILES) and not store.is_loaded(
            tables.EXCLUSIONS
        )

        resumed = full_run.run_audit(open_audit())
        rerun = full_run.run_audit(open_audit())

        assert (
            collect_sorted_tuples(resumed.rows, "repo_full_name", "outcome")
            == EXPECTED_OUTCOMES
        )
        assert (
            resumed.counts["load-repos.quarantined"]
            == resumed.counts["propose.proposals"]
            == 1
        )
        assert (collect_sorted_tuples(rerun.rows), rerun.counts) == (
            collect_sorted_tuples(resumed.rows),
            resumed.counts,
        )

    def test_later_run_creates_proposals_only_for_new_repos(self, open_audit, store):
        full_run.run_audit(open_audit())
        next_day_settings = replace(
            EXAMPLE_SETTINGS, run_time=EXAMPLE_SETTINGS.run_time + timedelta(days=1)
        )
        new_page = search_page(2, repo("b/new"))
        audit = open_audit(
            next_day_settings,
            repo_search_pages=[new_page],
            repo_files=[("b/new", CI_WORKFLOW_PATH, OUTDATED_WORKFLOW)],
        )

        assert full_run.run_audit(audit, Mode.PIN).counts["propose.handled"] == 1
        proposal_rows = collect_sorted_tuples(
            store.read(tables.PROPOSALS), "repo_full_name", "mode"
        )
        assert proposal_rows == [("a/stale", "upgrade"), ("b/new", "pin")]
        assert collect_sorted_tuples(store.read(tables.EXCLUSIONS)) == [
            ("a/blocked", "blocked"),
            ("a/escaped", "unchanged"),
            ("a/excluded", None),
            ("a/stale", "created"),
            ("b/new", "created"),
        ]

    def test_declined_repo_is_excluded_without_proposal(self, spark, land, store):
        audit = Audit(spark, land(), EXAMPLE_SETTINGS)
        declined_df = spark.createDataFrame(
            [("a/stale",), ("a/blocked",), ("a/current",)], "repo_full_name STRING"
        )

        assert (
            proposing.propose(audit, store, Mode.UPGRADE, declined=declined_df).counts[
                "proposals"
            ]
            == 0
        )
        assert collect_sorted_tuples(store.read(tables.OUTCOMES), "outcome") == [
            ("blocked",),
            ("declined",),
            ("unchanged",),
        ]
        assert proposing.propose(audit, store, Mode.UPGRADE).counts["handled"] == 0

    def test_store_mentions_upserts_rows(self, spark, land, store):
        mentions_df = Audit(spark, land(), EXAMPLE_SETTINGS).mentions(Mode.PIN)
        scanning.store_mentions(mentions_df.where("repo_full_name <> 'a/stale'"), store)
        merged_df = scanning.store_mentions(
            mentions_df.where("repo_full_name <> 'a/blocked'"), store
        ).rows

        assert collect_sorted_tuples(
            merged_df, "repo_full_name", "commit_sha", "change"
        ) == [
            ("a/blocked", "SHA", "kept"),
            ("a/escaped", "SHA", "replaced"),
            ("a/stale", "SHA", "inserted"),
        ]


def tracker_row(repo_name: str, status: str, day: int = 1) -> str:
    return f"| 2026-01-0{day} | {repo_name} | [{pr_url(repo_name)}]({pr_url(repo_name)}) | {status} |"


def test_record_deduplicates_pull_requests_across_runs(run_job, store):
    first_batch = {
        "pr_records": [pr_record(1, "a/a"), pr_record(2, "a/b", hour=24)],
        "pr_exclusions": [("a/b", "blocked")],
    }
    run_job(tracking.record, landed=first_batch)
    run_job(
        tracking.record,
        landed={
            "pr_records": [pr_record(3, "a/a", status="closed"), pr_record(4, "a/c")]
        },
    )
    replay = run_job(tracking.record)

    assert replay.counts == {"saved": 0, "excluded": 0, "tracker_lines": 0}
    assert collect_sorted_tuples(replay.rows, "repo_full_name", "status") == [
        ("a/a", "closed"),
        ("a/b", "open"),
        ("a/c", "open"),
    ]
    assert collect_sorted_tuples(store.read(tables.EXCLUSIONS)) == [
        ("a/a", "created"),
        ("a/b", "blocked"),
        ("a/c", "created"),
    ]
    expected_rows = [
        tracker_row("a/a", "open"),
        tracker_row("a/b", "open", day=2),
        tracker_row("a/c", "open"),
    ]
    assert read_tracker_markdown(store) == tracker.HEADER + expected_rows


def test_replaying_records_preserves_refreshed_status(run_job, store):
    landed = {
        "pr_records": [pr_record(1, "a/a")],
        "pr_status_checks": [(1, timestamp_at(5), pr_url("a/a"), True, "closed")],
    }
    run_job(tracking.record, landed=landed)
    assert run_job(tracking.refresh_ledger).counts == {"pull_requests": 1, "changed": 1}

    assert collect_sorted_tuples(run_job(tracking.record).rows, "status") == [
        ("merged",)
    ]
    run_job(tracking.render_tracker)
    assert read_tracker_markdown(store) == [
        *tracker.HEADER,
        tracker_row("a/a", "merged"),
    ]


def test_tracker_preserves_manual_edits_and_is_written_only_on_change(
    run_job, store, tmp_path
):
    manual_lines = [
        "Notes | with a bar",
        "",
        tracker_row("a/a", "open") + " ask again |",
    ]
    (tmp_path / "tracker.md").write_text("\n".join(manual_lines))
    tracking.import_tracker(str(tmp_path / "tracker.md"), store)
    run_job(
        tracking.record,
        landed={"pr_records": [pr_record(1, "a/a"), pr_record(2, "a/b")]},
    )

    status_checks = [(1, timestamp_at(5), pr_url("a/a"), None, None)]
    assert (
        run_job(
            tracking.refresh_tracker, landed={"pr_status_checks": status_checks}
        ).counts["changed"]
        == 1
    )
    refreshed_row = tracker_row("a/a", "unknown") + " ask again |"
    assert read_tracker_markdown(store) == [
        *manual_lines[:2],
        refreshed_row,
        tracker_row("a/b", "open"),
    ]

    markdown_path = store.note(tracking.MARKDOWN_NOTE_KEY)
    assert run_job(tracking.refresh_tracker).counts["changed"] == 0
    assert store.note(tracking.MARKDOWN_NOTE_KEY) == markdown_path


def test_detail_json_with_trailing_content_is_quarantined(run_job, store):
    # Synthetic payloads: valid JSON objects followed by trailing characters.
    suffixes = [" \n", "]", "] <html>", ",{}", ',{"end":"0"}]', "{}"]
    slugs = [f"acme/{i}" for i in range(len(suffixes))]
    details = [
        (i, timestamp_at(0), slug, detail_body(slug, "v1") + suffixes[i])
        for i, slug in enumerate(slugs)
    ]
    run_job(
        catalogs.load_actions,
        landed=marketplace_feeds(dict.fromkeys(slugs, "v1"))
        | {"marketplace_details": details},
    )

    assert collect_sorted_tuples(store.read(tables.ACTIONS), "name") == [("acme/0",)]
    assert (
        store.read(tables.ACTION_QUARANTINE).where("reason = 'malformed'").count()
        == len(suffixes) - 1
    )


def test_proposal_stores_final_pr_body_in_single_column(
    open_audit, one_repo_per_fate, store
):
    full_run.run_audit(
        open_audit(
            repo_files=[
                ("a/stale", ".github/pull_request_template.md", "é\n# Summary\nBye")
            ]
        )
    )
    body = "This PR updates outdated GitHub Action versions.\n\n"
    body += f"- Updated `acme/cache` from `v1` to `v2.0.0` in `{CI_WORKFLOW_PATH}`\n"
    proposals_df = store.read(tables.PROPOSALS)

    assert [value for value in proposals_df.head() if "Updated" in str(value)] == [
        f"é\n# Summary\n\n{body}\nBye"
    ]
    assert collect_sorted_tuples(
        proposals.assemble_proposals(proposals_df, Mode.UPGRADE), "body"
    ) == [(body,)]


def test_long_proposal_is_split_into_bounded_parts_that_reassemble(
    spark, land, one_repo_per_fate
):
    template = ("a/stale", ".github/pull_request_template.md", "é\n# Summary\nBye")
    files = [
        ("a/stale", f"é/{i}.yml", workflow(*["acme/cache@v1"] * 3)) for i in range(100)
    ]
    audit = Audit(spark, land(repo_files=[*files, template]), EXAMPLE_SETTINGS)
    single_part = proposing.propose(audit, Store.scratch(spark), Mode.UPGRADE)
    audit.settings = replace(EXAMPLE_SETTINGS, part_bytes=1000)
    multipart = proposing.propose(audit, Store.scratch(spark), Mode.UPGRADE)

    part_numbers, texts = zip(*collect_sorted_tuples(multipart.rows, "part", "text"))
    assert (
        part_numbers == tuple(range(1, 21))
        and max(len(text.encode()) for text in texts) < 1200
    )
    assert (
        collect_sorted_tuples(single_part.rows, "text") == [("".join(texts),)]
        and multipart.counts == single_part.counts
    )
    assert collect_sorted_tuples(
        proposals.assemble_proposals(multipart.rows, Mode.UPGRADE)
    ) == collect_sorted_tuples(
        proposals.assemble_proposals(single_part.rows, Mode.UPGRADE)
    )


def test_exclusion_ledger_does_not_build_drafts(
    spark, land, one_repo_per_fate, monkeypatch
):
    monkeypatch.setattr(proposals, "drafts", stop)
    assert changes.exclusion_ledger(spark, land()).where("added").count() == 6


@pytest.mark.parametrize("order", [1, -1])
def test_record_and_refresh_preserve_landed_tracker_in_either_order(
    land, run_job, store, order
):
    old_url = pr_url("a/old")
    new_url = pr_url("a/new")
    manual_lines = [
        "# Our tracker",
        "",
        "Ask before closing any.",
        f"| 2026-01-01 | a/old | [#1]({old_url}) | open |",
    ]
    land(
        tracker_lines=list(enumerate(manual_lines, 1)),
        pr_records=[pr_record(1, "a/old"), pr_record(2, "a/new")],
        pr_status_checks=[(1, timestamp_at(1), old_url, True, None)],
    )
    for job in [tracking.record, tracking.refresh_tracker][::order]:
        run_job(job)

    expected_rows = [
        manual_lines[-1].replace("open", "merged"),
        f"| 2026-01-01 | a/new | [{new_url}]({new_url}) | open |",
    ]
    assert read_tracker_markdown(store) == manual_lines[:-1] + expected_rows


def test_run_audit_raises_without_known_release(open_audit):
    audit = open_audit(
        repo_search_pages=[search_page(1, repo("a/b"))],
        repo_files=[("a/b", CI_WORKFLOW_PATH, OUTDATED_WORKFLOW)],
    )
    with pytest.raises(MissingInput, match="load-actions"):
        full_run.run_audit(audit)


def test_import_usages_invalidates_findings_from_previous_scan(
    run_job, open_audit, one_repo_per_fate, tmp_path
):
    run_job(catalogs.load_repos)
    usage_json.write_lines(
        run_job(scanning.scan_checkouts).rows.limit(1), str(tmp_path / "usages")
    )
    audit = open_audit()
    scanning.import_usages(str(tmp_path / "usages"), audit.store)

    assert audit.usages.count() == 1
    with pytest.raises(MissingInput, match="`scan`"):
        audit.findings.count()


def test_append_tracker_preserves_existing_lines_and_is_idempotent(
    land, run_job, store
):
    manual_lines = ["Notes", "", "", "| half a row", tracker_row("a/old", "open")]
    external_url = "https://elsewhere.example/a/far/pull/1"
    land(
        tracker_lines=[(10 * i - 20, line) for i, line in enumerate(manual_lines)],
        pr_records=[
            pr_record(1, "a/old"),
            pr_record(2, "a/new", hour=24),
            (3, "a/far", external_url, "b", timestamp_at(0), "open"),
        ],
        pr_status_checks=[
            (1, timestamp_at(30), pr_url("a/old"), True, None),
            (2, timestamp_at(30), pr_url("a/new"), False, "closed"),
        ],
    )
    refreshed_rows = [
        tracker_row("a/old", "merged"),
        tracker_row("a/new", "closed", day=2),
    ]
    expected_lines = [
        *manual_lines[:-1],
        *refreshed_rows,
        f"| 2026-01-01 | a/far | [{external_url}]({external_url}) | open |",
    ]

    assert run_job(tracking.append_tracker).counts == {
        "lines": 7,
        "appended": 2,
        "refreshed": 2,
    }
    assert read_tracker_markdown(store) == expected_lines
    assert run_job(tracking.append_tracker).counts == {
        "lines": 7,
        "appended": 0,
        "refreshed": 0,
    }
    assert run_job(tracking.record).counts["tracker_lines"] == 0
    assert read_tracker_markdown(store) == expected_lines


def test_append_tracker_adds_header_when_tracker_is_missing(run_job):
    lines_df = run_job(
        tracking.append_tracker, landed={"pr_records": [pr_record(1, "a/a")]}
    ).rows
    header_rows = [
        (line_number, line, "header", False)
        for line_number, line in enumerate(tracker.HEADER, 1)
    ]
    assert collect_sorted_tuples(lines_df) == [
        *header_rows,
        (5, tracker_row("a/a", "open"), "appended", False),
    ]

"""Tests for scanning, outdated-version detection and rewriting, using hand-computed expected results."""

import json
import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import (
    CI_WORKFLOW_PATH,
    marketplace_feeds,
    repo,
    search_page,
    tag_page,
    workflow,
)
from workflow_audit import Audit, Method, Mode
from workflow_audit.functions import versions
from workflow_audit.operators import outdated, rewrite, scan
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources.landing import FEED_SCHEMAS

WORKFLOW = """\
name: ci
on: push
jobs:
  build:
    steps:
      # - uses: acme/cache@v1
      - uses: acme/checkout@v3
      - uses: acme/checkout@v3.1
      - uses: acme/cache@v4
      - uses: "acme/setup@v2"
      - uses: acme/scan/init@v2
      - uses: ./local
      - uses: acme/lint@main
      - uses:  acme/deploy@v1
      - run: echo done
  call:
    uses: acme/shared/.github/workflows/x.yml@v1
"""
RELEASES = {
    "acme/checkout": "v4.0.1",
    "acme/cache": "v4.2.0",
    "acme/setup": "v5.0.0",
    "acme/scan": "v3.0.0-beta",
    "acme/lint": "v2.0.0",
    "acme/deploy": "2.1",
}


@pytest.fixture
def audit_of(spark, land):
    def build_audit(content: str) -> Audit:
        landing_dir = land(
            repo_search_pages=[search_page(1, repo("a/b"))],
            repo_files=[("a/b", CI_WORKFLOW_PATH, content)] * 2,
            tag_responses=[tag_page(1, "acme/checkout", {"v3": "SHA", "v2": "OLD"})],
            **marketplace_feeds(RELEASES),
        )
        return Audit(spark, landing_dir, EXAMPLE_SETTINGS)

    return build_audit


def collect_patches(
    audit: Audit, mode: Mode, method: Method = Method.EXACT
) -> list[tuple]:
    patched_df = rewrite.patched_files(
        audit.files, audit.mentions(mode, method), mode, method
    )
    return collect_sorted_tuples(patched_df, "edit_count", "new_content")


def changed_versions(audit: Audit, mode: Mode, method: Method) -> dict[int, str]:
    [(_, content)] = collect_patches(audit, mode, method)
    line_pairs = enumerate(
        zip(WORKFLOW.split("\n"), content.split("\n"), strict=True), start=1
    )
    return {
        line_number: new.split("@")[1]
        for line_number, (old, new) in line_pairs
        if old != new
    }


def test_exact_method_edits_only_parsed_usages(audit_of):
    audit = audit_of(WORKFLOW)

    assert collect_sorted_tuples(
        audit.usages, "line_number", "action_name", "action_path", "action_version"
    ) == [
        (7, "acme/checkout", None, "v3"),
        (8, "acme/checkout", None, "v3.1"),
        (9, "acme/cache", None, "v4"),
        (10, "acme/setup", None, "v2"),
        (11, "acme/scan", "init", "v2"),
        (12, None, None, None),
        (13, "acme/lint", None, "main"),
        (14, "acme/deploy", None, "v1"),
        (17, "acme/shared", ".github/workflows/x.yml", "v1"),
    ]
    assert changed_versions(audit, Mode.UPGRADE, Method.EXACT) == {
        7: "v4.0.1",
        8: "v4.0.1",
        10: 'v5.0.0"',
        14: "2.1",
    }
    assert changed_versions(audit, Mode.PIN, Method.EXACT) == {7: "SHA #v3"}


def test_textual_method_matches_comments_and_version_prefixes(audit_of):
    audit = audit_of(WORKFLOW)

    assert collect_sorted_tuples(
        audit.first_line_usages, "line_number", "action_raw", "action_version"
    ) == [
        (-1, "./local", "Unknown"),
        (-1, "acme/scan/init@v2", "Unknown"),
        (-1, "acme/setup@v2", "Unknown"),
        (-1, "acme/shared/.github/workflows/x.yml@v1", "Unknown"),
        (6, "acme/cache@v4", "v1"),
        (7, "acme/checkout@v3", "v3"),
        (7, "acme/checkout@v3.1", "v3"),
        (13, "acme/lint@main", "main"),
        (14, "acme/deploy@v1", "v1"),
    ]
    assert changed_versions(audit, Mode.UPGRADE, Method.TEXTUAL) == {
        6: "v4.2.0",
        7: "v4.0.1",
        8: "v4.0.1.1",
    }
    assert changed_versions(audit, Mode.PIN, Method.TEXTUAL) == {
        7: "SHA #v3",
        8: "SHA #v3.1",
    }


@pytest.mark.parametrize("line_end", ["\r\n", "\r", "\N{LINE SEPARATOR}"])
def test_multiple_pins_per_line_preserve_bom_quotes_and_line_endings(
    audit_of, line_end
):
    template = "\N{BYTE ORDER MARK}jobs: {{🚀: {{uses: 'acme/checkout@{}'}}, b: {{uses: acme/checkout@{}}}, # hi{}"
    template += 2 * line_end + "  c: {{uses: acme/checkout@{}}}}}{}"
    audit = audit_of(template.format("v3", "v2", "", "v2", ""))

    assert collect_patches(audit, Mode.PIN) == [
        (3, template.format("SHA", "OLD", " #v3 #v2", "OLD", " #v2"))
    ]


def test_escaped_version_is_not_rewritten(audit_of):
    escaped_refs = r'"acme/checkout@\x763"', r'"acme/checkout\x40v3"'
    audit = audit_of(workflow(*escaped_refs, "acme/checkout@v3"))

    assert audit.mentions().count() == 3
    assert collect_patches(audit, Mode.UPGRADE) == [
        (1, workflow(*escaped_refs, "acme/checkout@v4.0.1"))
    ]


def test_long_file_is_fully_rewritten(audit_of):
    audit = audit_of(workflow(*["acme/checkout@v3", "./local"] * 3_000))
    assert collect_patches(audit, Mode.UPGRADE) == [
        (3_000, workflow(*["acme/checkout@v4.0.1", "./local"] * 3_000))
    ]


def test_long_line_is_fully_rewritten(audit_of):
    def build_single_line_workflow(version: str) -> str:
        return json.dumps(
            {
                "jobs": {
                    "all": {"steps": [{"uses": f"acme/checkout@{version}"}] * 10_000}
                }
            }
        )

    assert collect_patches(audit_of(build_single_line_workflow("v3")), Mode.PIN) == [
        (10_000, build_single_line_workflow("SHA") + " #v3" * 10_000)
    ]


@pytest.mark.parametrize(
    "content", [None, "", "jobs: {}\n", workflow("x"), workflow("acme/checkout@main")]
)
def test_file_modified_after_scan_is_not_rewritten(audit_of, content):
    audit = audit_of(workflow("acme/checkout@v3"))
    files_df = audit.files.withColumn("content", F.lit(content).cast("string"))
    assert rewrite.patched_files(files_df, audit.mentions(), Mode.UPGRADE).isEmpty()


@pytest.mark.parametrize("mode", Mode)
def test_rewrite_is_idempotent(spark, odd_dir, mode):
    audit = Audit(spark, odd_dir, EXAMPLE_SETTINGS)
    patched_df = rewrite.patched_files(audit.files, audit.mentions(mode), mode)
    files_df = patched_df.drop("old_content", "edit_count").withColumnRenamed(
        "new_content", "content"
    )

    flagged_df = outdated.flags(
        scan.usages(scan.findings(files_df)), audit.versioned_actions
    )
    mentions_df = outdated.with_commits(
        outdated.mentions(flagged_df, audit.exclusions, EXAMPLE_SETTINGS), audit.tags
    )
    assert not files_df.isEmpty()
    assert rewrite.patched_files(files_df, mentions_df, mode).isEmpty()


def test_version_parsing_is_strict_for_releases_and_lenient_for_workflows(spark):
    expected_major_and_behind_v4 = {
        "v3": ("v3", True),
        "v3.9.9": ("v3", True),
        "v03": ("v03", True),
        "v4.0.1": ("v4", False),
        "v10": ("v10", False),
        "3.1": ("v3", False),
        "vv2": (None, True),
        "v2.1-beta": (None, True),
        **dict.fromkeys(["v2-beta", "v1_0", "v-1", "v 1", "v٣", "v3\n"], (None, False)),
        **dict.fromkeys(["vnext", "v", "V3", "main", ""], (None, False)),
    }
    versions_df = spark.createDataFrame(
        [(version,) for version in expected_major_and_behind_v4], "v STRING"
    )
    result_df = versions_df.withColumns(
        {
            "major": versions.release_major("v"),
            "behind": versions.is_major_behind("v", F.lit("v4")),
        }
    )
    assert {
        version: tuple(rest) for version, *rest in collect_sorted_tuples(result_df)
    } == expected_major_and_behind_v4


def test_invalid_utf8_content_is_marked_unreadable(spark):
    files_df = spark.createDataFrame(
        [("a/b", CI_WORKFLOW_PATH, b"jobs: \xff")],
        ["repo_full_name", "file_path", "content"],
    )
    findings_df = scan.findings(
        files_df.withColumn("content", F.col("content").cast("string"))
    )
    assert collect_sorted_tuples(findings_df, "status") == [("unreadable",)]


@pytest.mark.parametrize(
    "scanner", [scan.findings, scan.line_hits, scan.first_line_usages]
)
def test_scan_by_keys_selects_same_files_when_keys_exceed_broadcast_limit(
    spark, scanner
):
    files_df = spark.createDataFrame(
        [(name, CI_WORKFLOW_PATH, WORKFLOW) for name in ("a/b", "c/d")],
        FEED_SCHEMAS["repo_files"],
    )
    keys_df = spark.createDataFrame([("a/b",), ("e/f",)], "repo_full_name STRING")
    expected = collect_sorted_tuples(scanner(files_df.where("repo_full_name = 'a/b'")))

    assert (
        collect_sorted_tuples(scan.scan_by_keys(keys_df, files_df, scanner)) == expected
    )
    assert (
        collect_sorted_tuples(
            scan.scan_by_keys(keys_df, files_df, scanner, broadcast_limit=0)
        )
        == expected
    )


def run_text_replacement(
    spark, files: dict[str, tuple[str, list[tuple]]]
) -> dict[str, tuple]:
    """Run a textual upgrade. ``files`` maps each path to its content and ordered (action, old version, new version) edits."""
    file_rows = [("a/b", path, content) for path, (content, _) in files.items()]
    edit_rows = [
        ("a/b", path, line_number, *edit)
        for path, (_, file_edits) in files.items()
        for line_number, edit in enumerate(file_edits)
    ]
    edit_schema = "line_number INT, action_name STRING, detected_version STRING, latest_version STRING"
    mentions_df = spark.createDataFrame(
        edit_rows, f"repo_full_name STRING, file_path STRING, {edit_schema}"
    )
    files_df = spark.createDataFrame(file_rows, FEED_SCHEMAS["repo_files"])
    patched_df = rewrite.patched_files(
        files_df, mentions_df, Mode.UPGRADE, Method.TEXTUAL
    )
    return {
        path: (edit_count, text)
        for path, edit_count, text in collect_sorted_tuples(
            patched_df, "file_path", "edit_count", "new_content"
        )
    }


def test_chunked_replacement_matches_full_text_replacement(spark):
    rng, files, expected = random.Random(0), {}, {}
    fragments = [
        "uses: a/b@v3",
        "uses: a/bc@v3",
        "uses: z/z@v3",
        ".1",
        ".",
        "uses: ",
        "a/b@",
        "v4",
        " ",
        "\n",
        "é",
    ]
    edits = list(
        product(
            ["a/b", "a/bc", "z/z"], ["v3", "v3.1", "v4", "v3.uses"], ["v4.0.1", "v3"]
        )
    )
    for i in range(400):
        text, file_edits = files[f"{i}.yml"] = "".join(
            rng.choices(fragments, k=12)
        ), rng.choices(edits, k=5)
        edit_count = 0
        for name, old, new in file_edits:
            new_text = text.replace(f"uses: {name}@{old}", f"uses: {name}@{new}")
            text, edit_count = new_text, edit_count + (new_text != text)
        if text != files[f"{i}.yml"][0]:
            expected[f"{i}.yml"] = edit_count, text
    assert run_text_replacement(spark, files) == expected


def test_replacing_thousands_of_actions_in_large_file_meets_time_limit(spark):
    names = [f"owner/action-{i}" for i in range(3000)]
    content = workflow(*[f"{name}@v3.1" for name in names] * 33)
    start_time = time.monotonic()
    patched = run_text_replacement(
        spark, {CI_WORKFLOW_PATH: (content, [(name, "v3", "v4.0.1") for name in names])}
    )

    assert len(content) > 3_500_000 and time.monotonic() - start_time < 40
    assert patched == {CI_WORKFLOW_PATH: (3000, content.replace("@v3.1", "@v4.0.1.1"))}

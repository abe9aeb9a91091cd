"""Tests for reading and writing checkout trees, JSON directories and Markdown files on disk."""

import errno
import json
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import CI_WORKFLOW_PATH, timestamp_at
from workflow_audit import MissingInput
from workflow_audit.jobs import ingest
from workflow_audit.sources import checkout_tree, markdown, tables, usage_json
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.landing import LandingReader


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def stop():
    raise InterruptedError


def test_checkout_ingest_preserves_contents_and_quarantines_skipped_paths(
    spark, tmp_path
):
    contents = {
        CI_WORKFLOW_PATH: "a: 1\r\n",
        ".github/_b.yml": "\N{BYTE ORDER MARK}é",
        "x/y/z/.c": "",
        "a b%20[1]:*.gz": "plain",
    }
    files = {f"a/.b/{path}": text.encode() for path, text in contents.items()}
    root = write_files(
        tmp_path / "my tree",
        files | {"_c/d/bad": b"\xff", "stray": b"", "a/stray": b""},
    )
    (Path(root) / "a/.b/loop").symlink_to(root)
    (Path(root) / "a/.b/outside").symlink_to(__file__)
    (Path(root) / "a/empty").mkdir()
    os.mkfifo(f"{root}/a/.b/pipe")
    open(root.encode() + b"/a/.b/\xff", "w").close()
    landing = LandingReader(spark, str(tmp_path / "landing"))

    assert ingest.ingest_checkouts(root, landing).counts == {
        "files": 5,
        "unreadable": 1,
        "skipped": 6,
    }
    readable_rows = sorted(("a/.b", *file) for file in contents.items())
    assert collect_sorted_tuples(landing.read("repo_files")) == [
        ("_c/d", "bad", None),
        *readable_rows,
    ]
    assert dict(
        collect_sorted_tuples(
            landing.quarantine("repo_files").read("path STRING, reason STRING")
        )
    ) == {
        "a/.b/loop": "link",
        "a/.b/outside": "link",
        "a/.b/pipe": "special",
        "a/.b/\N{REPLACEMENT CHARACTER}": "bad_name",
        "a/stray": "stray",
        "stray": "stray",
    }


def test_empty_tree_has_no_files(spark, tmp_path):
    assert collect_sorted_tuples(checkout_tree.read(spark, str(tmp_path)).files) == []


def test_flat_layout_reports_unknown_and_ambiguous_folders(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            f"{folder}/{CI_WORKFLOW_PATH}": b"x"
            for folder in ("a_b_c", "d_e_f", "unknown")
        },
    )
    repos_df = spark.createDataFrame(
        [("a_b/c",), ("a/b_c",), ("d/e_f",)], "repo_full_name STRING"
    )
    tree = checkout_tree.read(spark, root, repos_df)

    assert collect_sorted_tuples(tree.files) == [
        ("d/e_f", CI_WORKFLOW_PATH, "x")
    ] and collect_sorted_tuples(tree.repos) == [("d/e_f",)]
    assert collect_sorted_tuples(tree.skipped) == [
        (f"a_b_c/{CI_WORKFLOW_PATH}", "ambiguous_folder"),
        (f"unknown/{CI_WORKFLOW_PATH}", "unknown_folder"),
    ]


def test_large_repository_is_listed_in_parallel(spark, tmp_path, monkeypatch):
    root = write_files(tmp_path, {f"a/b/{i}/x": b"" for i in range(40)})
    original_repartition = checkout_tree._dealt_out
    partition_counts = []

    def repartition_spy(paths_df, count):
        partition_counts.append(
            original_repartition(paths_df, count)
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        return original_repartition(paths_df, count)

    monkeypatch.setattr(checkout_tree, "_PATHS_PER_TASK", 10)
    monkeypatch.setattr(checkout_tree, "_dealt_out", repartition_spy)
    assert checkout_tree.read(spark, root).files.count() == 40
    assert partition_counts[:3] == [1, 1, 1] and min(partition_counts[3:]) >= 4


def test_each_task_reads_contiguous_sorted_path_range(spark, tmp_path):
    paths = sorted(
        f"a/{repo}/{folder}/{name}"
        for repo in range(10)
        for folder in "bc"
        for name in "xyz"
    )
    files_df = checkout_tree.read(
        spark, write_files(tmp_path, {path: path.encode() for path in paths})
    ).files
    assert [row.content for row in files_df.collect()] == paths


def test_transient_io_error_fails_task_instead_of_skipping_file():
    assert (
        checkout_tree.read_file_bytes(
            Mock(open_input_file=Mock(side_effect=PermissionError)), "a"
        )
        is None
    )
    with pytest.raises(OSError):
        checkout_tree.read_file_bytes(
            Mock(open_input_file=Mock(side_effect=OSError(errno.EIO, "made up"))), "a"
        )


def test_ingest_replaces_refetched_repository_files_atomically(spark, land, tmp_path):
    landing = LandingReader(
        spark,
        land(
            repo_files=[
                (name, "old", "1") for name in ("a/kept", "a/again", "a/emptied")
            ]
        ),
    )
    root = write_files(tmp_path / "tree", {"a/again/x": b"2", "a/new/x": b"2"})
    (Path(root) / "a/emptied").mkdir()
    original_rows = collect_sorted_tuples(landing.read("repo_files"))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        original_move = Folder.move
        patch.setattr(
            Folder,
            "move",
            lambda *args: original_move(*args) if "quarantine" in args[2] else stop(),
        )
        ingest.ingest_checkouts(root, landing)
    assert collect_sorted_tuples(landing.read("repo_files")) == original_rows

    expected_rows = [("a/again", "x", "2"), ("a/kept", "old", "1"), ("a/new", "x", "2")]
    for _ in range(2):
        ingest.ingest_checkouts(root, landing)
        assert collect_sorted_tuples(landing.read("repo_files")) == expected_rows


def test_appending_to_single_file_feed_raises(spark, tmp_path):
    landing = LandingReader(spark, write_files(tmp_path, {"repo_files.parquet": b""}))
    with pytest.raises(NotADirectoryError, match="single file"):
        landing.deliveries("repo_files").add(spark.range(1))


def test_json_ingest_is_incremental_and_visible_to_streams(spark, tmp_path):
    landing = LandingReader(spark, str(tmp_path / "landing"))
    streamed_rows = []
    for check_id in (1, 2):
        lines = f'{{"check_id": {check_id}}}\nbroken'.encode()
        root = write_files(
            tmp_path / "json", {f"pr_status_checks/{check_id}.json": lines}
        )
        assert ingest.ingest_json(root, landing)["pr_status_checks"].counts == {
            "loaded": 1,
            "quarantined": 1,
        }
    assert ingest.ingest_json(root, landing)["pr_status_checks"].counts == {
        "loaded": 0,
        "quarantined": 0,
    }

    writer = landing.stream("pr_status_checks").writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(
            collect_sorted_tuples(batch_df, "check_id")
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        sorted(streamed_rows)
        == collect_sorted_tuples(landing.read("pr_status_checks"), "check_id")
        == [(1,), (2,)]
    )


def test_malformed_json_lines_are_quarantined_with_raw_text(spark, tmp_path):
    valid_line = json.dumps(
        {
            "check_id": 1,
            "observed_at": "2026-01-01T01:00:00.000036+01:00",
            "pr_url": "u",
            "new": [1],
        }
    )
    # Synthetic malformed records: truncated line, wrong type, missing ID, non-objects and trailing data.
    invalid_lines = [
        valid_line[:-1],
        '{"check_id": "one"}',
        "{}",
        "null",
        "<html>",
        valid_line + valid_line,
        f"{valid_line} junk",
        f"{valid_line}]",
    ]
    root = write_files(
        tmp_path / "json",
        {
            "pr_status_checks/day=1/a.json": "\n".join(
                [valid_line, "", *invalid_lines, valid_line]
            ).encode()
        },
    )
    landing = LandingReader(spark, str(tmp_path / "landing"))

    assert ingest.ingest_json(root, landing)["pr_status_checks"].counts == {
        "loaded": 2,
        "quarantined": 8,
    }
    assert (
        collect_sorted_tuples(landing.read("pr_status_checks"))
        == [(1, timestamp_at(1e-8), "u", None, None)] * 2
    )
    assert collect_sorted_tuples(
        landing.quarantine("pr_status_checks").read("raw STRING")
    ) == sorted(zip(invalid_lines))
    with pytest.raises(MissingInput, match="no subfolder named after a feed"):
        ingest.ingest_json(str(tmp_path), landing)


def test_usages_round_trip_through_json_lines_and_arrays(spark, tmp_path):
    rows = [
        ("a/b", 'ü "x".yml', line_number, 15, "x/y@3.10\n", "x/y", None, "3.10")
        for line_number in range(1, 41)
    ]
    usages_df = spark.createDataFrame(rows, tables.USAGES.schema)
    usage_json.write_lines(
        usages_df.where("line_number <= 30"), str(tmp_path / "lines")
    )
    usage_json.write_arrays(
        usages_df.where("line_number > 10"),
        str(tmp_path / "deep/arrays"),
        rows_per_file=5,
    )
    write_files(tmp_path, {"none/empty.json": b"[]"})

    arrays = [
        json.loads(file.read_text())
        for file in tmp_path.glob("deep/arrays/part-*")
        if file.stat().st_size
    ]
    assert len(arrays) > 3 and sum(map(len, arrays)) == 30
    assert (
        collect_sorted_tuples(usage_json.read(spark, str(tmp_path), tables.USAGES))
        == rows
    )


def test_indented_option_reads_multiline_json_arrays(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "a.json": json.dumps(
                [{"line_number": 1}, {"line_number": 2}], indent=2
            ).encode()
        },
    )
    assert collect_sorted_tuples(
        usage_json.read(spark, root, tables.USAGES, indented=True), "line_number"
    ) == [(1,), (2,)]


def test_markdown_preserves_line_order_across_files_and_splits(
    spark, tmp_path, sql_conf
):
    lines = [
        (line_number, f"| é {line_number * 7919 % 500} |" if line_number % 9 else "")
        for line_number in range(1, 501)
    ]
    markdown.write(
        spark.createDataFrame(lines[::-1], tables.TRACKER.schema),
        str(tmp_path / "report"),
    )
    sql_conf({"spark.sql.files.maxPartitionBytes": "256"})

    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert (
        collect_sorted_tuples(markdown.read(spark, str(tmp_path / "report"))) == lines
    )

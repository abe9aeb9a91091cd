"""Test the read cost of refetched checkouts and the compaction of superseded versions."""

import json
import shutil
from pathlib import Path
from random import Random

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.plans import executed_plan, count_files_read
from workflow_audit import cli
from workflow_audit.jobs import compaction
from workflow_audit.operators import prefilter
from workflow_audit.sources import deliveries, folders
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.landing import FEED_SCHEMAS, LandingReader

REPO_FILES_SCHEMA = FEED_SCHEMAS["repo_files"]


@pytest.fixture
def landing(spark, tmp_path) -> LandingReader:
    return LandingReader(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, landing):
    """Return a function that writes a batch of checkouts, each given as its single file's content, or None if empty."""

    def write_batch(**checkouts: str | None) -> None:
        values = ", ".join(
            f"('{name}', '{content or ''}')" for name, content in checkouts.items()
        )
        df = spark.sql(
            f"SELECT col1 repo_full_name, 'ci.yml' file_path, col2 content FROM VALUES {values}"
        )
        landing.deliveries("repo_files").add(
            df.where("content != ''").coalesce(1), df.select("repo_full_name")
        )

    return write_batch


def read_current_files(landing: LandingReader) -> list[tuple]:
    return collect_sorted_tuples(
        landing.read("repo_files"), "repo_full_name", "content"
    )


def read_all_file_versions(landing: LandingReader) -> list[tuple]:
    return collect_sorted_tuples(
        landing.deliveries("repo_files").read_all_copies(REPO_FILES_SCHEMA),
        "repo_full_name",
        "content",
    )


def stop(*_):
    raise InterruptedError


def test_read_after_refetch_scans_content_once_without_shuffle(
    landing, deliver, sql_conf
):
    deliver(a="1", b="1")
    deliver(c="2")
    deliver(a="3", c="3")
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files_df = landing.read("repo_files")
    plan = executed_plan(files_df)

    assert read_current_files(landing) == [("a", "3"), ("b", "1"), ("c", "3")]
    assert plan.count("content:string") == 1 and "ShuffleQueryStage" not in plan
    assert count_files_read(files_df, "content") == 2


def test_random_upserts_compactions_and_deletes_match_dict_model(landing, deliver):
    rng, expected = Random(4), {}
    for step in range(9):
        checkouts = {
            name: rng.choice([str(step)] * 3 + [None])
            for name in rng.sample("abcde", rng.randint(1, 3))
        }
        deliver(**checkouts)
        expected = {
            name: content for name, content in (expected | checkouts).items() if content
        }
        if step % 4 == 1:
            landing.deliveries("repo_files").free()
        if step % 4 == 3:
            compaction.compact_checkouts(landing)
            assert read_all_file_versions(landing) == sorted(expected.items())
        assert read_current_files(landing) == sorted(expected.items())


@pytest.mark.parametrize("step", ["move", "remove_if_own"])
def test_interrupted_compaction_loses_no_data_and_completes_on_rerun(
    landing, deliver, monkeypatch, step
):
    deliver(a="old", b="kept", c="gone")
    deliver(a="new", c=None)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, step, stop)
        compaction.compact_checkouts(landing)
    assert read_current_files(landing) == [("a", "new"), ("b", "kept")]

    compaction.compact_checkouts(landing)
    assert (
        read_current_files(landing)
        == read_all_file_versions(landing)
        == [("a", "new"), ("b", "kept")]
    )
    assert compaction.compact_checkouts(landing).counts == {
        "files_copied": 0,
        "left_to_delete": 0,
    }


def test_compaction_aborts_on_concurrent_refetch(landing, deliver, monkeypatch):
    deliver(a="1", b="1")
    deliver(a="2")

    def save_with_concurrent_write(*args, original_save=deliveries.save):
        monkeypatch.undo()
        deliver(b="3")
        return original_save(*args)

    monkeypatch.setattr(deliveries, "save", save_with_concurrent_write)
    with pytest.raises(RuntimeError, match="meanwhile"):
        compaction.compact_checkouts(landing)
    assert read_current_files(landing) == [("a", "2"), ("b", "3")]


def test_compaction_supersedes_but_does_not_delete_files_from_other_runs(
    land, landing, deliver, monkeypatch, capsys
):
    land(repo_files=[("a", "ci.yml", "by a crawler"), ("b", "ci.yml", "by a crawler")])
    crawler_file = Path(landing.root, "repo_files.parquet/0000.parquet")
    crawler_file = crawler_file.rename(crawler_file.with_name("crawl 1+[2].parquet"))
    deliver(a="earlier", c="earlier")
    monkeypatch.setattr(folders, "_OWN_FOLDERS", set())
    deliver(a="now")

    assert cli.main(["compact-checkouts", "--landing", landing.root]) == 0
    paths = sorted(
        map(
            Path,
            json.loads(capsys.readouterr().out.splitlines()[-1])["paths_to_delete"],
        )
    )
    assert len(read_all_file_versions(landing)) == 7 and paths[0] == crawler_file
    paths[0].unlink()
    shutil.rmtree(*paths[1:])
    assert (
        read_current_files(landing)
        == read_all_file_versions(landing)
        == [("a", "now"), ("b", "by a crawler"), ("c", "earlier")]
    )


def test_compacts_immediately_when_superseded_keys_exceed_broadcast_limit(
    landing, deliver, monkeypatch
):
    deliver(a="1", b="1")
    monkeypatch.setattr(prefilter, "BROADCAST_LIMIT_BYTES", 10)
    deliver(a="2")
    assert read_current_files(landing) == [
        ("a", "2"),
        ("b", "1"),
    ] and "Join" not in executed_plan(landing.read("repo_files"))

"""Test the CLI end to end, from an empty store to a tracked pull request, and the settings that it loads."""

import json
import tomllib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import CI_WORKFLOW_PATH, repo, search_page, workflow
from workflow_audit import Settings, cli
from workflow_audit.settings import EXAMPLE_SETTINGS
from workflow_audit.sources import tables

HEADER_LINES = 4
EXAMPLE_FILE = Path(__file__).parents[1] / "example-settings.toml"


@pytest.fixture
def command(spark, odd_dir, store, capsys):
    def run_cli(args: str, landing: str = odd_dir) -> dict | str:
        exit_code = cli.main(
            [
                *args.split(),
                "--landing",
                landing,
                "--store",
                store.root,
                "--settings",
                str(EXAMPLE_FILE),
            ]
        )
        captured = capsys.readouterr()
        return (
            json.loads(captured.out.splitlines()[-1])
            if exit_code == 0
            else captured.err
        )

    return run_cli


def test_ingests_and_scans_checkout_directory(land, store, command, tmp_path):
    (tmp_path / "tree/a_b" / CI_WORKFLOW_PATH).parent.mkdir(parents=True)
    (tmp_path / "tree/a_b" / CI_WORKFLOW_PATH).write_text(workflow("x/y@v1"))
    command("load-repos", land(repo_search_pages=[search_page(1, repo("a/b"))]))
    new_landing_dir = str(tmp_path / "fresh")

    assert command("plan-fetch", new_landing_dir) == {"to_fetch": 1}
    for _ in range(2):
        counts = command(
            f"ingest-checkouts --flat --source {tmp_path}/tree", new_landing_dir
        )
        assert counts == {"files": 1, "unreadable": 0, "skipped": 0}
        assert command("plan-fetch", new_landing_dir) == {"to_fetch": 0}
    assert "PATH_ALREADY_EXISTS" in command(
        f"export repos --target {tmp_path}/tree", new_landing_dir
    )
    assert "PATH_NOT_FOUND" in command("load-actions", new_landing_dir)
    assert command("scan --method textual", new_landing_dir) == {"usages": 1}
    assert collect_sorted_tuples(store.read(tables.FIRST_LINE_USAGES)) == [
        ("a/b", CI_WORKFLOW_PATH, "x/y@v1", "x/y", "v1", 4)
    ]


def test_example_file_matches_example_settings():
    assert Settings(**tomllib.loads(EXAMPLE_FILE.read_text())) == EXAMPLE_SETTINGS


@pytest.mark.parametrize(
    "text", ["denied_repo = []", 'denied_repos = "a/b"', "not toml"]
)
def test_invalid_settings_exit_with_error(spark, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit, match="Cannot use the settings"):
        cli.main(
            [
                "init",
                "--store",
                str(tmp_path),
                "--settings",
                str(tmp_path / "settings.toml"),
            ]
        )


@pytest.mark.parametrize(
    ("run_time", "cutoff"),
    [
        ("2026-08-31T23:00", (2026, 2, 28)),
        ("2026-02-19", (2025, 8, 19)),
        ("2026-07-01T01:00+02:00", (2025, 12, 30)),
    ],
)
def test_activity_cutoff_uses_calendar_months_in_utc(run_time, cutoff):
    assert Settings(datetime.fromisoformat(run_time)).activity_cutoff == datetime(
        *cutoff, tzinfo=UTC
    )

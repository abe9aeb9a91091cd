"""Row builders and writers for the landing feeds. All names, URLs and commits are synthetic test data."""

from __future__ import annotations

import hashlib
import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from workflow_audit.sources.landing import FEED_SCHEMAS

CI_WORKFLOW_PATH = ".github/workflows/ci.yml"


def write_feeds(root: Path, **rows: list[tuple]) -> str:
    """Append one Parquet file to each given feed, and create any other missing feed as an empty dataset."""
    for feed, ddl in FEED_SCHEMAS.items():
        feed_dir = root / f"{feed}.parquet"
        if feed in rows or not feed_dir.exists():
            feed_dir.mkdir(parents=True, exist_ok=True)
            records = pa.array(
                rows.get(feed, []), pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
            )
            file_index = len(list(feed_dir.iterdir()))
            temp_path = feed_dir / "_arriving"
            pq.write_table(pa.Table.from_struct_array(records), temp_path)
            # Streams read files in mtime order, so mtimes must be unique. The atomic rename prevents partial reads.
            os.utime(temp_path, (timestamp_at(0).timestamp() + file_index,) * 2)
            temp_path.rename(feed_dir / f"{file_index:04d}.parquet")
    return str(root)


def run_sql(landing_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with each feed in the landing directory registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(landing_dir) / f"{feed}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
        return pa.table(connection.sql(statement))


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def fake_sha(*seed: object) -> str:
    return hashlib.sha1(repr(seed).encode()).hexdigest()


def repo(name: str, **overrides) -> dict:
    """Build a repository search result that is valid and eligible by default."""
    defaults = {
        "full_name": name,
        "clone_url": f"https://forge.example/{name}.git",
        "stargazers_count": 10,
        "archived": False,
        "pushed_at": "2026-01-01T00:00:00Z",
        "fork": False,
        "size": 1,
        "default_branch": None,
    }
    return defaults | overrides


def search_page(page_id: int, *items: dict | None, hour: float = 0) -> tuple:
    return page_id, timestamp_at(hour), 1000, 1, list(items)


def detail_body(action: str, release: object, stars: object = 5) -> str:
    owner, name = action.split("/")
    release_data = {"latestRelease": {"tagName": release}}
    payload = {
        "action": {"stars": stars},
        "repository": {"owner": owner, "name": name},
        "releaseData": release_data,
    }
    return json.dumps({"payload": payload})


def marketplace_feeds(releases: dict[str, str]) -> dict[str, list[tuple]]:
    """Build rows for both marketplace feeds from a mapping of action name to latest release."""
    details = [
        (detail_id, timestamp_at(0), name, detail_body(name, releases[name]))
        for detail_id, name in enumerate(releases)
    ]
    return {
        "marketplace_pages": [(1, timestamp_at(0), 1, [(a, a) for a in releases])],
        "marketplace_details": details,
    }


def tag_page(
    response_id: int,
    action: str,
    commits: dict[str, str],
    hour: float = 0,
    page: int = 1,
) -> tuple:
    return (
        response_id,
        timestamp_at(hour),
        action,
        page,
        [(tag, (commit,)) for tag, commit in commits.items()],
        None,
    )


def workflow(*uses: str) -> str:
    """Build workflow YAML with one step per ``uses`` value. Steps start on line 4 and values at column 15."""
    return "jobs:\n  build:\n    steps:\n" + "".join(
        f"      - uses: {value}\n" for value in uses
    )


def pr_url(name: str, number: int = 1) -> str:
    return f"https://forge.example/{name}/pull/{number}"


def sighting(
    snapshot_id: int,
    name: str,
    number: int,
    title: str | None,
    state="open",
    author="dev",
    hour=0,
) -> tuple:
    return (
        snapshot_id,
        timestamp_at(hour),
        name,
        number,
        state,
        title,
        pr_url(name, number),
        author,
    )


def pr_record(
    record_id: int,
    name: str,
    number: int = 1,
    status="open",
    hour=0,
    branch="audit/update-actions-1",
):
    return record_id, name, pr_url(name, number), branch, timestamp_at(hour), status

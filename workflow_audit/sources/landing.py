"""The landing zone: one Parquet file or directory of raw crawler output per feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workflow_audit.operators.keyed import earliest_by_key
from workflow_audit.session import create_empty_df
from workflow_audit.sources.deliveries import Deliveries

FEED_SCHEMAS = {
    "repo_search_pages": """
        page_id BIGINT, fetched_at TIMESTAMP, max_stars INT, page INT,
        items ARRAY<STRUCT<
            full_name: STRING, clone_url: STRING, stargazers_count: INT, archived: BOOLEAN,
            pushed_at: STRING, fork: BOOLEAN, size: INT, default_branch: STRING>>""",
    "marketplace_pages": """
        page_id BIGINT, fetched_at TIMESTAMP, page INT, results ARRAY<STRUCT<name: STRING, slug: STRING>>""",
    "marketplace_details": "response_id BIGINT, fetched_at TIMESTAMP, slug STRING, body STRING",
    "tag_responses": """
        response_id BIGINT, fetched_at TIMESTAMP, action_name STRING, page INT,
        tags ARRAY<STRUCT<name: STRING, commit: STRUCT<sha: STRING>>>,
        lookup STRUCT<tag: STRING, object: STRUCT<sha: STRING, type: STRING>>""",
    "repo_files": "repo_full_name STRING, file_path STRING, content STRING",
    "repo_snapshots": """
        snapshot_id BIGINT, fetched_at TIMESTAMP, repo_full_name STRING,
        files ARRAY<STRUCT<file_path: STRING, content: STRING>>""",
    "pull_requests": """
        sighting_id BIGINT, fetched_at TIMESTAMP, repo_full_name STRING, pr_number BIGINT,
        state STRING, title STRING, html_url STRING, author STRING""",
    "pull_request_files": "repo_full_name STRING, pr_number BIGINT, filename STRING",
    "pr_records": """
        record_id BIGINT, repo_full_name STRING, pr_url STRING, branch_name STRING,
        created_at TIMESTAMP, status STRING""",
    "pr_status_checks": "check_id BIGINT, observed_at TIMESTAMP, pr_url STRING, merged BOOLEAN, state STRING",
    "tracker_lines": "line_id BIGINT, line STRING",
    "pr_exclusions": "repo_full_name STRING, reason STRING",
}

# These feeds are deduplicated by key, keeping the first row to land. In other feeds, rows sharing a key are duplicates.
UNIQUE_FEEDS = ("pr_records", "tracker_lines", "pr_exclusions")

# The ingest run number, set on rows that were loaded from JSON.
LANDED_RUN_COLUMN = "landed_run"


def get_feed_schema(feed: str, with_run: bool) -> str:
    return (
        f"{FEED_SCHEMAS[feed]}, {LANDED_RUN_COLUMN} INT"
        if with_run
        else FEED_SCHEMAS[feed]
    )


def get_feed_columns(feed: str) -> list[str]:
    return StructType.fromDDL(FEED_SCHEMAS[feed]).names


def get_feed_key(feed: str) -> list[str]:
    """Return the feed's key columns: the first column, or all columns for ``pull_request_files``, which has no ID."""
    return (
        get_feed_columns(feed)
        if feed == "pull_request_files"
        else get_feed_columns(feed)[:1]
    )


@dataclass(frozen=True)
class LandingReader:
    """Reads feeds with their declared schemas. Downstream operators handle late, duplicate and malformed rows."""

    spark: SparkSession
    root: str

    def deliveries(self, feed: str) -> Deliveries:
        return Deliveries(self.spark, self.root, f"{feed}.parquet")

    def quarantine(self, feed: str) -> Deliveries:
        """Return the dataset of records rejected from a feed."""
        return Deliveries(self.spark, self.root, f"quarantine/{feed}")

    def receipts(self) -> Deliveries:
        """Return the ingest log: one delivery per completed JSON ingest, recording the state of each file it read."""
        return Deliveries(self.spark, self.root, "receipts")

    def read(self, feed: str, with_run: bool = False) -> DataFrame:
        """Read a feed, optionally with ``LANDED_RUN_COLUMN``. Unique feeds are deduplicated however they landed."""
        rows = self.deliveries(feed).read(get_feed_schema(feed, with_run))
        if feed not in UNIQUE_FEEDS:
            return rows
        arrival_order = F.struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.row_index",
        )
        return earliest_by_key(
            rows.withColumn("arrival", arrival_order), get_feed_key(feed), ["arrival"]
        ).drop("arrival")

    def read_if_landed(self, feed: str, with_run: bool = False) -> DataFrame:
        """Read a feed, or return an empty DataFrame if it does not exist yet, e.g. exclusions on a new installation."""
        if self.deliveries(feed).exists():
            return self.read(feed, with_run)
        return create_empty_df(self.spark, get_feed_schema(feed, with_run))

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Moved files keep their modification time, and by default Spark ignores files more than a week old.
        reader = reader.option("maxFileAge", "36500d")
        # The file stream source requires a plain path to be a directory; a glob can also match a single file.
        return reader.parquet(f"{self.root}/{{{feed}}}.parquet")

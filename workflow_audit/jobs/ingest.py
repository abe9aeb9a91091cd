"""Jobs that ingest crawler output into the feeds. Each run is written as an atomic delivery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import MissingInput
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import checkouts
from workflow_audit.operators.keyed import earliest_by_key, union_all
from workflow_audit.operators.prefilter import exclude_keys
from workflow_audit.session import run_concurrently, materialize, create_empty_df, save
from workflow_audit.sources import checkout_tree, landed_json
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.landing import (
    FEED_SCHEMAS,
    LANDED_RUN_COLUMN,
    UNIQUE_FEEDS,
    LandingReader,
    get_feed_columns,
    get_feed_key,
)

# Feeds that every audit requires. The first delivery creates them empty if it does not include them.
CATALOG_FEEDS = ("repo_search_pages", "marketplace_pages", "marketplace_details")
CHECKOUT_FEEDS = ("repo_files", "repo_snapshots")


def ingest_json(json_dir: str, landing: LandingReader) -> dict[str, JobResult]:
    """Load the lines that are new in each subfolder named after a feed. Bad lines go to ``quarantine/<feed>``.

    A file is read only if its size or time has changed since the last run that finished, and then gives only the lines
    that were not taken from it before. A feed with unique keys takes only the first record of each. So the job can be
    stopped at any point and repeated at will. Rows note the number of the run that brought them as ``landed_run``.
    """
    feeds = list(filter(Folder(landing.spark, json_dir).exists, FEED_SCHEMAS))
    if not feeds:
        raise MissingInput(
            f"{json_dir} has no subfolder named after a feed: {', '.join(FEED_SCHEMAS)}."
        )
    ingest_log = landing.receipts()
    run_number = ingest_log.count() + 1
    processed_files_df = ingest_log.read_if_any(landed_json.FILE_STATE_SCHEMA)

    def ingest_feed(feed: str) -> tuple[DataFrame, JobResult]:
        files_df = landed_json.list_files(landing.spark, f"{json_dir}/{feed}")
        changed_files = save(
            files_df.join(processed_files_df, files_df.columns, "anti")
        )
        if changed_files.row_count or not landing.deliveries(feed).exists():
            return changed_files.rows, _load_files(
                f"{json_dir}/{feed}", changed_files.rows, landing, feed, run_number
            )
        return changed_files.rows, JobResult(
            create_empty_df(landing.spark, FEED_SCHEMAS[feed]),
            {"loaded": 0, "quarantined": 0},
        )

    changed_file_dfs, results = zip(
        *run_concurrently(
            landing.spark, *(partial(ingest_feed, feed) for feed in feeds)
        )
    )
    ingest_log.add(union_all(changed_file_dfs))
    return dict(zip(feeds, results))


def ingest_checkouts(
    tree_dir: str, landing: LandingReader, flat_layout_repos_df: DataFrame | None = None
) -> JobResult:
    """Ingest a directory tree of checkouts into the file feed. Each replaces all earlier files of its repository.

    For the flat layout, pass the repositories that the tree contains. Skipped entries go to ``quarantine/repo_files``.
    """
    tree = checkout_tree.read(landing.spark, tree_dir, flat_layout_repos_df)
    skipped = landing.quarantine("repo_files").add(tree.skipped)
    saved = landing.deliveries("repo_files").add(
        tree.files, replacing=tree.repos, readable=F.count("content")
    )
    unreadable_count = saved.row_count - saved.metrics["readable"]
    return JobResult(
        saved.rows,
        {
            "files": saved.row_count,
            "unreadable": unreadable_count,
            "skipped": skipped.row_count,
        },
    )


def read_delivery(source: LandingReader) -> dict[str, DataFrame]:
    """Read all feeds from a folder that has the same layout as the landing folder."""
    delivery = {
        feed: source.read(feed)
        for feed in FEED_SCHEMAS
        if source.deliveries(feed).exists()
    }
    if not delivery:
        raise MissingInput(
            f"{source.root} has no <feed>.parquet for any of {', '.join(FEED_SCHEMAS)}."
        )
    return delivery


def ingest_delivery(
    delivery: Mapping[str, DataFrame], landing: LandingReader
) -> JobResult:
    """Ingest DataFrames keyed by feed name. Returns the repositories that received a checkout.

    A checkout, even an empty one, replaces all earlier files of its repository. Other feeds are append-only and skip
    rows whose keys already exist, so a delivery can safely be re-ingested after an interruption at any point.
    """
    if unknown_feeds := sorted(delivery.keys() - FEED_SCHEMAS.keys()):
        raise ValueError(
            f"A delivery holds any of {', '.join(FEED_SCHEMAS)}, but not {', '.join(unknown_feeds)}."
        )
    default_feeds = [
        *CHECKOUT_FEEDS,
        *(feed for feed in CATALOG_FEEDS if not landing.deliveries(feed).exists()),
    ]
    feed_dfs = {
        feed: create_empty_df(landing.spark, FEED_SCHEMAS[feed])
        for feed in default_feeds
    } | dict(delivery)
    append_only_feeds = [feed for feed in feed_dfs if feed not in CHECKOUT_FEEDS]

    def append_new_rows(feed: str) -> int:
        df = feed_dfs[feed].withColumn("place", F.monotonically_increasing_id())
        return (
            landing.deliveries(feed)
            .add(_filter_new_keys(df, landing, feed, F.col("place")).drop("place"))
            .row_count
        )

    def upsert_checkouts() -> JobResult:
        repos_df, files_df = checkouts.resolve_checkouts(
            *(feed_dfs[feed] for feed in CHECKOUT_FEEDS)
        )
        file_feed = landing.deliveries("repo_files")
        skip_write = file_feed.exists() and repos_df.isEmpty()
        return JobResult(
            repos_df,
            {
                "repo_files": (
                    0
                    if skip_write
                    else file_feed.add(files_df, replacing=repos_df).row_count
                )
            },
        )

    checkout_result, *counts = run_concurrently(
        landing.spark,
        upsert_checkouts,
        *(partial(append_new_rows, feed) for feed in append_only_feeds),
    )
    return JobResult(
        checkout_result.rows,
        dict(zip(append_only_feeds, counts)) | checkout_result.counts,
    )


def _load_files(
    folder: str, files_df: DataFrame, landing: LandingReader, feed: str, run_number: int
) -> JobResult:
    targets = quarantine, deliveries = landing.quarantine(feed), landing.deliveries(
        feed
    )
    lines_df = landed_json.read_lines(folder, files_df)
    if processed_key_dfs := [
        target.read(landed_json.LINE_KEY_SCHEMA)
        for target in targets
        if target.exists()
    ]:
        lines_df = landed_json.filter_unprocessed_lines(
            lines_df, files_df, union_all(processed_key_dfs)
        )
    lines_df = landed_json.parse_lines(lines_df, feed)
    valid_df = landed_json.get_valid_records(lines_df)
    if feed in UNIQUE_FEEDS:
        valid_df = _filter_new_keys(
            valid_df, landing, feed, F.col(landed_json.LINE_POSITION_COLUMN)
        )

    rejected = quarantine.add(landed_json.get_rejected_lines(lines_df))
    loaded = deliveries.add(
        valid_df.drop(landed_json.LINE_POSITION_COLUMN).withColumn(
            LANDED_RUN_COLUMN, F.lit(run_number)
        )
    )
    return JobResult(
        loaded.rows.select(get_feed_columns(feed)),
        {"loaded": loaded.row_count, "quarantined": rejected.row_count},
    )


def _filter_new_keys(
    df: DataFrame, landing: LandingReader, feed: str, order_by: Column
) -> DataFrame:
    """Return rows whose keys are not yet in the feed. For feeds with unique keys, keep only the first row per key."""
    columns = df.columns
    deliveries = landing.deliveries(feed)
    if deliveries.exists():
        # Wrap the key in a struct so that the comparison is null-safe.
        key = F.struct(*get_feed_key(feed)).alias("key")
        existing_keys_df = materialize(
            deliveries.read(FEED_SCHEMAS[feed]).select(key).distinct()
        )
        df = exclude_keys(df.select("*", key), existing_keys_df).drop("key")
    return (
        earliest_by_key(df, get_feed_key(feed), [order_by]).select(columns)
        if feed in UNIQUE_FEEDS
        else df
    )

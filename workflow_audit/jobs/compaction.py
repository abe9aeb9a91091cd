"""Compaction jobs that reclaim storage from refetched checkouts, whose superseded files remain in the feed."""

from __future__ import annotations

from workflow_audit.audit import MissingInput
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import checkouts
from workflow_audit.session import materialize
from workflow_audit.sources.deliveries import ORIGIN_COLUMN, Deliveries
from workflow_audit.sources.landing import FEED_SCHEMAS, LandingReader

_REPO_FILES_SCHEMA = FEED_SCHEMAS["repo_files"]


def compact_checkouts(landing: LandingReader) -> JobResult:
    """Rewrite deliveries to drop superseded files, so that later jobs no longer read them.

    The swap is a single rename. An interrupted run leaves all current files readable, the next run completes the work,
    and no job's result changes. Old deliveries are deleted only if the current process wrote them. The rest are marked
    obsolete, and their ``path`` is returned for the owner to delete. In both cases, reopen any audits afterwards.
    """
    feed = _get_file_feed(landing)
    copied_count = feed.compact(_REPO_FILES_SCHEMA)
    obsolete_paths = feed.free()
    paths_df = landing.spark.createDataFrame(list(zip(obsolete_paths)), "path STRING")
    return JobResult(
        paths_df, {"files_copied": copied_count, "left_to_delete": len(obsolete_paths)}
    )


def compact_and_report_sizes(landing: LandingReader) -> JobResult:
    """Compact the feed and report the storage used by each file before and after.

    Returns the output of ``checkouts.compute_freed_bytes``. This reads the contents of every file.
    """
    feed = _get_file_feed(landing)
    before_df = materialize(
        checkouts.summarize_file_copies(
            feed.read_all_copies(_REPO_FILES_SCHEMA), ORIGIN_COLUMN
        )
    )
    counts = compact_checkouts(landing).counts
    return JobResult(
        materialize(
            checkouts.compute_freed_bytes(
                before_df,
                feed.read_all_copies(_REPO_FILES_SCHEMA),
                feed.read(_REPO_FILES_SCHEMA),
                ORIGIN_COLUMN,
            )
        ),
        counts,
    )


def _get_file_feed(landing: LandingReader) -> Deliveries:
    feed = landing.deliveries("repo_files")
    if not feed.exists():
        raise MissingInput(
            f"{landing.root} holds no checkouts. Run `take-delivery` or `ingest-checkouts` first."
        )
    return feed

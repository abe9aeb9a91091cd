"""Jobs that maintain the ledger and the Markdown tracker of opened pull requests.

The tracker's lines are stored as a table. Whenever they change, they are also exported as Markdown to the folder
recorded in the store metadata under ``tracker_markdown``.

A tracker initialized from the landed lines stays in sync with that feed. When new lines land, it is rebuilt from all
manually maintained lines, followed by the pull requests that they do not list. The result is therefore independent of
how the lines were batched. An imported or rendered tracker is detached from the feed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs.proposing import exclude_repos
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import ledger, tracker
from workflow_audit.operators.keyed import require_unique, union_all
from workflow_audit.session import WriteResult, run_concurrently, save
from workflow_audit.sources import markdown, tables
from workflow_audit.sources.landing import (
    LANDED_RUN_COLUMN,
    UNIQUE_FEEDS,
    get_feed_key,
    get_feed_schema,
)
from workflow_audit.sources.store import Store

MARKDOWN_NOTE_KEY = "tracker_markdown"
_FOLLOWS_FEED = "tracker_follows_feed"
_WAS_REFRESHED = "tracker_was_refreshed"


def record(audit: Audit, store: Store, adopt_tracker: bool = True) -> JobResult:
    """Apply the landed records of opened pull requests to the ledger, the exclusions and the tracker.

    Landed, manually maintained lines are merged into the tracker first, unless ``adopt_tracker`` is false.
    """
    existing_ledger_df = store.read(tables.PR_LEDGER)
    with store.atomic():
        saved, counts = _save_pr_records(audit, store)
        if adopt_tracker and _merge_landed_lines(audit, store):
            _replace_tracker(store, store.read(tables.HAND_KEPT_LINES))
            appended_count = _append_to_tracker(
                audit, store, store.read(tables.PR_LEDGER)
            )
            if store.note(_WAS_REFRESHED):
                _refresh_tracker(audit, store, store.read(tables.TRACKER))
        else:
            appended_count = _append_to_tracker(
                audit, store, saved.rows.join(existing_ledger_df, "pr_url", "anti")
            )
    return JobResult(
        store.read(tables.PR_LEDGER), counts | {"tracker_lines": appended_count}
    )


def sync_ledger(audit: Audit, store: Store) -> JobResult:
    """Sync the ledger, the exclusions and the tracker with their feeds, regardless of how often those were ingested.

    The commit is atomic and fails if an ingested or stored table has duplicate keys. Returns each stored entry's
    ``target`` table, ``entry_key`` and ``entry_value``, and the ``landed_run`` that ingested its source row, if any.
    """
    with store.atomic():
        _merge_landed_lines(audit, store)
        tracker_result = _extend_tracker(
            audit, store, anew=bool(store.note(_FOLLOWS_FEED))
        )
        _, counts = _save_pr_records(audit, store)
        _require_unique_keys(audit, store)

    def build_lineage(
        target: str,
        df: DataFrame,
        key_col: str,
        value_col: str,
        feed: str,
        join_key: str,
    ) -> DataFrame:
        runs_df = audit.landing.read_if_landed(feed, with_run=True).select(
            *get_feed_key(feed), LANDED_RUN_COLUMN
        )
        entry_cols = (
            F.col(key_col).cast("string").alias("entry_key"),
            F.col(value_col).alias("entry_value"),
            LANDED_RUN_COLUMN,
        )
        return df.join(
            runs_df.toDF(join_key, LANDED_RUN_COLUMN), join_key, "left"
        ).select(F.lit(target).alias("target"), *entry_cols)

    lineage_dfs = [
        build_lineage(
            "ledger",
            store.read(tables.PR_LEDGER),
            "pr_url",
            "status",
            "pr_records",
            "record_id",
        ),
        build_lineage(
            "exclusions",
            store.read(tables.EXCLUSIONS),
            REPO_COL,
            "reason",
            "pr_exclusions",
            REPO_COL,
        ),
        build_lineage(
            "tracker",
            tracker_result.rows,
            "line_id",
            "line",
            "tracker_lines",
            "landed_id",
        ),
    ]
    return JobResult(union_all(lineage_dfs), counts | tracker_result.counts)


def refresh_ledger(audit: Audit, store: Store) -> JobResult:
    """Update each pull request in the ledger to its latest status. Returns the ledger with old and new statuses."""
    refreshed = save(audit.refreshed_ledger, changed=F.count_if("changed"))
    store.replace(tables.PR_LEDGER, refreshed.rows)
    return JobResult(
        refreshed.rows, {"pull_requests": refreshed.row_count, **refreshed.metrics}
    )


def refresh_tracker(audit: Audit, store: Store) -> JobResult:
    """Update the statuses in the tracker, preserving all other text. It is written only if a status changed."""
    with store.atomic():
        if not store.is_loaded(tables.TRACKER):
            store.set_note(_FOLLOWS_FEED, True)
        return _refresh_tracker(audit, store, audit.tracker_lines)


def append_tracker(audit: Audit, store: Store) -> JobResult:
    """Append recorded pull requests missing from the tracker and update all statuses, preserving existing lines.

    Landed, manually maintained lines are merged first. The lines and their Markdown export are committed atomically,
    and rerunning produces the same text. Returns each ``line`` with its ``origin`` and whether it was ``refreshed``.
    """
    with store.atomic():
        result = _extend_tracker(audit, store, anew=_merge_landed_lines(audit, store))
    return JobResult(result.rows.drop("landed_id"), result.counts)


def render_tracker(audit: Audit, store: Store) -> JobResult:
    """Regenerate the tracker from the ledger and the latest statuses, discarding all manual edits."""
    return _detach_tracker(store, tracker.render_ledger(audit.refreshed_ledger))


def import_tracker(markdown_path: str, store: Store) -> JobResult:
    """Take over a tracker that was kept or edited by hand."""
    return _detach_tracker(store, markdown.read(store.spark, markdown_path))


def _save_pr_records(audit: Audit, store: Store) -> tuple[WriteResult, dict[str, int]]:
    records_df = audit.landing.read("pr_records")
    saved, excluded = run_concurrently(
        store.spark,
        lambda: store.upsert(
            tables.PR_LEDGER,
            ledger.get_unapplied_saves(records_df, store.read(tables.PR_LEDGER)),
        ),
        lambda: exclude_repos(
            audit, store, records_df.select(REPO_COL, F.lit("created").alias("reason"))
        ),
    )
    return saved, {"saved": saved.row_count, "excluded": excluded.row_count}


def _merge_landed_lines(audit: Audit, store: Store) -> bool:
    """Insert newly landed lines unless the tracker is detached from the feed. Returns whether it needs a rebuild."""
    is_initial_load = not store.is_loaded(tables.TRACKER)
    if not is_initial_load and not store.note(_FOLLOWS_FEED):
        return False
    store.set_note(_FOLLOWS_FEED, True)
    inserted = store.insert_missing(
        tables.HAND_KEPT_LINES, audit.landing.read_if_landed("tracker_lines")
    )
    return is_initial_load or inserted.row_count > 0


def _extend_tracker(audit: Audit, store: Store, anew: bool) -> JobResult:
    host_url = audit.settings.host_url
    landed_prs_df = ledger.get_latest_saves(audit.landing.read("pr_records"))
    all_prs_df = union_all(
        [
            landed_prs_df,
            store.read(tables.PR_LEDGER).join(landed_prs_df, "pr_url", "anti"),
        ]
    )
    lines_df = tracker.append_unlisted_prs(
        store.read(tables.HAND_KEPT_LINES if anew else tables.TRACKER),
        all_prs_df,
        host_url,
    )
    refreshed_df = tracker.refresh_statuses(
        lines_df, _get_latest_statuses(audit), host_url
    ).select(
        "line_id",
        F.col("new_line").alias("line"),
        "origin",
        F.col("changed").alias("refreshed"),
        F.when(F.lit(anew), F.col("earlier_id")).alias("landed_id"),
    )
    saved = save(
        refreshed_df,
        appended=F.count_if(F.col("origin") == "appended"),
        refreshed=F.count_if("refreshed"),
    )
    store.set_note(_WAS_REFRESHED, True)
    return JobResult(
        saved.rows, _replace_tracker(store, saved.rows).counts | saved.metrics
    )


def _refresh_tracker(audit: Audit, store: Store, lines_df: DataFrame) -> JobResult:
    refreshed = save(
        tracker.refresh_statuses(
            lines_df, _get_latest_statuses(audit), audit.settings.host_url
        ),
        changed=F.count_if("changed"),
    )
    store.set_note(_WAS_REFRESHED, True)
    if refreshed.metrics["changed"]:
        _replace_tracker(store, refreshed.rows.withColumnRenamed("new_line", "line"))
    return JobResult(
        refreshed.rows, {"lines": refreshed.row_count, **refreshed.metrics}
    )


def _get_latest_statuses(audit: Audit) -> DataFrame:
    return ledger.get_latest_statuses(audit.landing.read_if_landed("pr_status_checks"))


def _require_unique_keys(audit: Audit, store: Store) -> None:
    """Fail if the ledger, the exclusions, the tracker or the ingested rows of a unique-key feed have duplicate keys.

    Files added to a feed by other means may repeat a key, as reading the feed keeps only the first row per key.
    """
    checks = [
        (store.read(table), table.key, table.name)
        for table in (tables.PR_LEDGER, tables.EXCLUSIONS, tables.TRACKER)
    ]
    for feed in UNIQUE_FEEDS:
        feed_df = audit.landing.deliveries(feed).read_if_any(
            get_feed_schema(feed, with_run=True)
        )
        checks.append(
            (feed_df.where(F.isnotnull(LANDED_RUN_COLUMN)), get_feed_key(feed), feed)
        )
    run_concurrently(
        store.spark, *(partial(require_unique, *check) for check in checks)
    )


def _detach_tracker(store: Store, lines_df: DataFrame) -> JobResult:
    with store.atomic():
        store.set_note(_FOLLOWS_FEED, False)
        return _replace_tracker(store, lines_df)


def _append_to_tracker(audit: Audit, store: Store, prs_df: DataFrame) -> int:
    max_line_id = None
    if store.is_loaded(tables.TRACKER):
        lines_df = store.read(tables.TRACKER)
        max_line_id = lines_df.agg(F.max("line_id")).head()[0]
        prs_df = tracker.find_unlisted_prs(prs_df, lines_df, audit.settings.host_url)
    appended_count = store.append(
        tables.TRACKER, tracker.render_ledger(prs_df, max_line_id)
    ).row_count
    if appended_count:
        _publish_markdown(store)
    return appended_count


def _replace_tracker(store: Store, lines_df: DataFrame) -> JobResult:
    with store.atomic():
        saved = store.replace(tables.TRACKER, lines_df)
        _publish_markdown(store)
    return JobResult(saved.rows, {"lines": saved.row_count})


def _publish_markdown(store: Store) -> None:
    output_dir = store.new_folder(MARKDOWN_NOTE_KEY)
    markdown.write(store.read(tables.TRACKER), output_dir)
    store.set_note(MARKDOWN_NOTE_KEY, output_dir)

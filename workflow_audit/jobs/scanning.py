"""Jobs that scan the checkouts and store the findings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit, MissingInput
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs.catalogs import require_eligible_repos, require_releases
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import history, keyed, outdated, outlines, scan, sketches
from workflow_audit.session import materialize, save
from workflow_audit.settings import Method
from workflow_audit.sources import tables, usage_json
from workflow_audit.sources.deliveries import (
    ORIGIN_COLUMN,
    WRITTEN_AT_COLUMN,
    collect_origins,
)
from workflow_audit.sources.landing import FEED_SCHEMAS
from workflow_audit.sources.store import Store


def scan_checkouts(
    audit: Audit, store: Store, method: Method = Method.EXACT, allow_empty: bool = False
) -> JobResult:
    """Run a full scan of the eligible repositories' checkouts and overwrite the stored usages.

    The exact scan also stores its other findings, so that reports do not need to reparse files. The textual scan also
    writes its usages as JSON, to the folder recorded in the store metadata under ``usage_json``.
    """
    if not allow_empty:
        require_eligible_repos(audit)
        if audit.landing.read_if_landed("repo_files").isEmpty():
            raise MissingInput(
                "There are no checkouts. Fetch what `plan-fetch` lists and run `ingest-checkouts`."
            )
    with store.atomic():
        if method == Method.TEXTUAL:
            json_dir = store.new_folder("usage_json")
            usage_json.write_lines(
                audit.scan_eligible(scan.first_line_usages), json_dir
            )
            store.set_note("usage_json", json_dir)
            return import_usages(json_dir, store, method)
        findings = store.replace(
            tables.FINDINGS,
            audit.scan_eligible(scan.findings),
            files=F.count_if("is_first_of_file"),
        )
        usages = store.replace(tables.USAGES, scan.usages(findings.rows))
        store.unload(tables.SCANNED_CHECKOUTS)
    return JobResult(usages.rows, {**findings.metrics, "usages": usages.row_count})


def scan_changes(audit: Audit, store: Store) -> JobResult:
    """Incrementally update the stored usages, reading only changed checkouts and parsing only uncached file contents.

    The store tracks which deliveries each repository was scanned from. Its findings are replaced if it has since been
    refetched or its eligibility has changed. The resulting tables match those of an exact ``scan_checkouts``.
    """
    files_df = audit.landing.deliveries("repo_files").read_with_origin(
        FEED_SCHEMAS["repo_files"]
    )
    checkouts_df = files_df.groupBy(REPO_COL, ORIGIN_COLUMN).agg(
        F.max(WRITTEN_AT_COLUMN).alias(WRITTEN_AT_COLUMN)
    )
    current_df = materialize(
        checkouts_df.join(audit.eligible_repos.select(REPO_COL), REPO_COL)
    )
    with store.atomic():
        if not store.is_loaded(tables.SCANNED_CHECKOUTS):
            store.unload(tables.FINDINGS)
            store.unload(tables.USAGES)
        checkout_counts_df = (
            current_df.unionByName(store.read(tables.SCANNED_CHECKOUTS))
            .groupBy(*current_df.columns)
            .count()
        )
        stale_repos = save(
            checkout_counts_df.where("count = 1").select(REPO_COL).distinct()
        )
        to_scan_df = store.upsert(
            tables.SCANNED_CHECKOUTS,
            current_df.join(stale_repos.rows, REPO_COL),
            replacing=stale_repos.rows,
        ).rows

        yaml_files_df = scan.filter_yaml_files(
            files_df.where(F.col(ORIGIN_COLUMN).isin(collect_origins(to_scan_df)))
        )
        digests = save(
            scan.scan_by_keys(
                to_scan_df.select(REPO_COL).distinct(), yaml_files_df, outlines.digests
            )
        )
        new_outlines_df = outlines.parse_missing_outlines(
            yaml_files_df, digests.rows, store.read(tables.OUTLINES)
        )
        saved_outlines = store.insert_missing(tables.OUTLINES, new_outlines_df)
        findings = outlines.findings(digests.rows, store.read(tables.OUTLINES))
        findings = store.upsert(tables.FINDINGS, findings, replacing=stale_repos.rows)
        usages = store.upsert(
            tables.USAGES, scan.usages(findings.rows), replacing=stale_repos.rows
        )
    results = {
        "repos": stale_repos,
        "files": digests,
        "parsed": saved_outlines,
        "usages": usages,
    }
    return JobResult(
        store.read(tables.USAGES),
        {name: result.row_count for name, result in results.items()},
    )


def prune_outlines(audit: Audit, store: Store) -> JobResult:
    """Evict cached outlines that are no longer referenced by a current checkout or a latest snapshot.

    No job's result changes, as content that reappears is parsed again. File contents are read once but not parsed.
    This also writes to the snapshot streams' outline tables, so stop those streams before running it. Returns the
    checkouts' outlines.
    """

    @cache
    def get_snapshot_digests() -> DataFrame:
        snapshots_df = audit.landing.read_if_landed("repo_snapshots")
        latest_df = keyed.latest_by_key(
            snapshots_df.select(REPO_COL, *history.SNAPSHOT_ORDER),
            [REPO_COL],
            history.SNAPSHOT_ORDER,
        )
        return materialize(
            outlines.compute_snapshot_digests(
                snapshots_df, materialize(latest_df.select("snapshot_id"))
            )
        )

    def get_checkout_digests() -> DataFrame:
        return outlines.digests(
            scan.filter_yaml_files(audit.landing.read_if_landed("repo_files"))
        )

    total_count = retained_count = 0
    with store.atomic():
        for table in filter(
            store.is_loaded,
            (tables.OUTLINES, tables.LIVE_OUTLINES, tables.ALERT_OUTLINES),
        ):
            outlines_df, digests_df = store.read(table), (
                get_checkout_digests()
                if table is tables.OUTLINES
                else get_snapshot_digests()
            )
            total_count += outlines_df.count()
            retained_count += store.replace(
                table, outlines.filter_referenced_outlines(outlines_df, digests_df)
            ).row_count
    return JobResult(
        store.read(tables.OUTLINES),
        {"kept": retained_count, "forgotten": total_count - retained_count},
    )


def import_usages(
    json_dir: str, store: Store, method: Method = Method.EXACT
) -> JobResult:
    """Overwrite the stored usages with the deduplicated rows of the JSON files under ``json_dir``.

    Findings from an earlier exact scan would be inconsistent with these usages, so they are invalidated.
    """
    table = tables.USAGE_TABLE_BY_METHOD[method]
    with store.atomic():
        saved = store.replace(table, usage_json.read(store.spark, json_dir, table))
        if method == Method.EXACT:
            store.unload(tables.FINDINGS)
            store.unload(tables.SCANNED_CHECKOUTS)
    return JobResult(saved.rows, {"usages": saved.row_count})


def flag_outdated(
    audit: Audit, store: Store, method: Method = Method.EXACT, allow_empty: bool = False
) -> JobResult:
    """Flag outdated usages and overwrite the stored flags.

    Unless ``allow_empty`` is set, this fails if no releases are known, as every usage would then appear up to date.
    Positions are checked for uniqueness unless they come from the exact scan.
    """
    usages_df, releases_df = audit.usages_and_releases(method)
    if not allow_empty:
        require_releases(releases_df)
    is_from_exact_scan = method == Method.EXACT and (
        audit.store is None or audit.store.is_loaded(tables.FINDINGS)
    )
    flags_df = outdated.flags(usages_df, releases_df, method)
    saved = store.replace(
        tables.FLAG_TABLE_BY_METHOD[method],
        flags_df,
        check_key=not is_from_exact_scan,
        outdated=F.count_if("is_outdated"),
    )
    return JobResult(saved.rows, {"comparable": saved.row_count, **saved.metrics})


def store_mentions(mentions_df: DataFrame, store: Store) -> JobResult:
    """Upsert mentions by line, keeping the rightmost on each line. Returns the table with each row's ``change``."""
    key_cols = list(tables.MENTIONS.key)
    with store.atomic():
        store.declare(tables.MENTIONS)
        existing_df = store.read(tables.MENTIONS)
        saved = store.upsert(tables.MENTIONS, mentions_df, order=["start_column"])
    dfs_by_change_type = {"kept": existing_df, "inserted": saved.rows}
    labeled_keys_df = keyed.union_all(
        df.select(*key_cols, F.lit(change_type).alias("side"))
        for change_type, df in dfs_by_change_type.items()
    )
    changes_df = labeled_keys_df.groupBy(*key_cols).agg(
        F.when(F.count("*") == 1, F.min("side")).otherwise("replaced").alias("change")
    )
    return JobResult(
        store.read(tables.MENTIONS).join(changes_df, key_cols),
        {"merged": saved.row_count},
    )


def store_history(audit: Audit, store: Store) -> JobResult:
    """Rebuild the history table of the periods in which each repository used each action version."""
    saved = store.replace(
        tables.USAGE_HISTORY,
        history.compute_usage_periods(audit.snapshots, audit.snapshot_usages),
    )
    return JobResult(saved.rows, {"periods": saved.row_count})


def store_sketches(audit: Audit, store: Store) -> JobResult:
    """Store mergeable sketches for each action, used to estimate the reach of any set of actions."""
    saved = store.replace(tables.REACH_SKETCHES, sketches.reach_sketches(audit.usages))
    return JobResult(saved.rows, {"actions": saved.row_count})

"""Jobs that initialize the store and load the repository, action and tag catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit, MissingInput
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import actions, keyed, repos, tags
from workflow_audit.session import run_concurrently, save
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store, Table


def init_store(store: Store) -> list[str]:
    """Create any missing core tables and add new columns to existing ones. Returns the names of all tables."""
    with store.atomic():
        for table in tables.CORE_TABLES:
            store.declare(table)
    return store.table_names()


def load_repos(audit: Audit, store: Store, limit: int | None = None) -> JobResult:
    """Overwrite the repository catalog, optionally keeping only the top N by stars, and quarantine invalid entries."""
    catalog = (
        audit.landed_repos
        if limit is None
        else repos.get_top_by_stars(audit.landed_repos, REPO_COL, limit)
    )
    return _load_with_quarantine(
        store,
        tables.REPOS,
        catalog,
        tables.REPO_QUARANTINE,
        repos.get_rejected_entries(audit.search_entries),
    )


def load_actions(audit: Audit, store: Store, limit: int | None = None) -> JobResult:
    """Overwrite the action catalog, optionally keeping only the top N by stars, and quarantine invalid entries."""
    catalog = (
        audit.landed_actions
        if limit is None
        else repos.get_top_by_stars(audit.landed_actions, "name", limit)
    )
    rejects = actions.find_rejects(audit.listings, audit.details)
    with store.atomic():
        loaded = _load_with_quarantine(
            store, tables.ACTIONS, catalog, tables.ACTION_QUARANTINE, rejects
        )
        versioned = store.replace(
            tables.VERSIONED_ACTIONS, actions.select_stable_releases(loaded.rows)
        )
    return JobResult(loaded.rows, loaded.counts | {"versioned": versioned.row_count})


def validate(audit: Audit, store: Store) -> JobResult:
    """Write only the quarantine tables, to preview what a load would reject before overwriting any catalog."""
    with store.atomic():
        repo_rejects, action_rejects = run_concurrently(
            store.spark,
            lambda: store.replace(
                tables.REPO_QUARANTINE, repos.get_rejected_entries(audit.search_entries)
            ),
            lambda: store.replace(
                tables.ACTION_QUARANTINE,
                actions.find_rejects(audit.listings, audit.details),
            ),
        )
    counts = {"quarantined": repo_rejects.row_count + action_rejects.row_count}
    return JobResult(repo_rejects.rows.unionByName(action_rejects.rows), counts)


def merge_repos(batch: DataFrame, store: Store) -> JobResult:
    """Upsert the catalog of a partial crawl. Returns the merged table with each row's ``change`` and ``old_stars``."""
    classified = keyed.classify_upsert(
        store.read(tables.REPOS), batch, [REPO_COL], ignoring=["checked_at"]
    )
    merged = store.upsert(tables.REPOS, batch, check_key=True)
    changes = classified.select(
        REPO_COL, "change", F.col("old.stars").alias("old_stars")
    )
    return JobResult(
        store.read(tables.REPOS).join(changes, REPO_COL), {"merged": merged.row_count}
    )


def load_tags(audit: Audit, store: Store, refresh: bool = False) -> JobResult:
    """Upsert the tags of the versioned actions, skipping actions that already have stored tags unless refreshing."""
    stored_tags = store.read(tables.ACTION_TAGS)
    should_skip = F.col("skip").eqNullSafe(True)
    loaded_actions = stored_tags.select(
        "action_name", F.lit(not refresh).alias("skip")
    ).distinct()
    candidate_actions = audit.versioned_actions.select("action_name")
    plan = save(
        candidate_actions.join(loaded_actions, "action_name", "left"),
        skipped=F.count_if(should_skip),
    )

    landed_tags = tags.catalog(
        audit.landing.read("tag_responses"), plan.rows.where(~should_skip)
    )
    new_or_changed = landed_tags.join(stored_tags, landed_tags.columns, "anti")
    saved = store.upsert(tables.ACTION_TAGS, new_or_changed)
    counts = {
        "processed": plan.row_count - plan.metrics["skipped"],
        **plan.metrics,
        "tags": saved.row_count,
    }
    return JobResult(store.read(tables.ACTION_TAGS), counts)


def plan_tag_lookups(audit: Audit, store: Store) -> JobResult:
    """Store the list of versioned actions that have no stored tags, for the crawler to fetch."""
    responses = audit.landing.read_if_landed("tag_responses")
    pending = tags.get_pending_lookups(
        audit.versioned_actions, store.read(tables.ACTION_TAGS), responses
    )
    saved = store.replace(tables.TAG_LOOKUPS, pending)
    return JobResult(saved.rows, {"to_look_up": saved.row_count})


def plan_fetch(
    audit: Audit, store: Store, force: bool = False, allow_empty: bool = False
) -> JobResult:
    """Store the list of repositories that the fetcher should check out. Nothing is cloned or deleted."""
    if not allow_empty:
        require_eligible_repos(audit)
    fetched_files = audit.landing.read_if_landed("repo_files")
    saved = store.replace(
        tables.FETCH_LIST, repos.fetch_list(audit.eligible_repos, fetched_files, force)
    )
    return JobResult(saved.rows, {"to_fetch": saved.row_count})


def require_eligible_repos(audit: Audit) -> None:
    if audit.eligible_repos.isEmpty():
        raise MissingInput(
            "No repository is eligible. Land a recent repository search and run `load-repos` first."
        )


def require_releases(versioned_actions: DataFrame) -> None:
    if versioned_actions.isEmpty():
        raise MissingInput(
            "No action has a known release. Land the marketplace's details and run `load-actions`."
        )


def _load_with_quarantine(
    store: Store, table: Table, rows: DataFrame, quarantine: Table, rejects: DataFrame
) -> JobResult:
    with store.atomic():
        loaded, rejected = run_concurrently(
            store.spark,
            lambda: store.replace(table, rows),
            lambda: store.replace(quarantine, rejects),
        )
    return JobResult(
        loaded.rows, {table.name: loaded.row_count, "quarantined": rejected.row_count}
    )

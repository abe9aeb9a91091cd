"""A single iteration of the crawl, fetch and audit cycle, on a new or existing store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from workflow_audit.audit import Audit
from workflow_audit.jobs import catalogs, ingest, scanning
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import checkouts
from workflow_audit.session import run_concurrently


def process_delivery(
    audit: Audit, delivery: Mapping[str, DataFrame], allow_empty: bool = False
) -> JobResult:
    """Ingest the delivered feeds, update catalogs, tags, usages and flags, and plan the next fetches and tag lookups.

    Only changed checkouts are scanned. All tables are committed atomically, so a run that is interrupted, or fails
    because no action has a known release, leaves the store unchanged and can be retried. Returns the output of
    ``checkouts.compute_repo_status`` and the counts from each step.
    """
    if audit.store is None:
        raise ValueError(
            "Taking a delivery needs settings.store_dir: each step reads what the earlier ones stored."
        )
    results = {"ingest": ingest.ingest_delivery(delivery, audit.landing)}
    audit = audit.reopened()
    store = audit.store
    with store.atomic():
        results["repos"], results["actions"] = run_concurrently(
            audit.spark,
            lambda: catalogs.load_repos(audit, store),
            lambda: catalogs.load_actions(audit, store),
        )
        if not allow_empty:
            catalogs.require_releases(audit.versioned_actions)
        # The first delivery may contain only pages: checkouts and tags arrive later, from the fetch and lookup plans.
        results["scan"], results["plan"], results["tags"] = run_concurrently(
            audit.spark,
            lambda: scanning.scan_changes(audit, store),
            lambda: catalogs.plan_fetch(audit, store, allow_empty=True),
            lambda: _update_tags(audit),
        )
        results["flag"] = scanning.flag_outdated(audit, store, allow_empty=True)

    counts = {
        f"{step}.{metric}": count
        for step, result in results.items()
        for metric, count in result.counts.items()
    }
    repo_status_df = checkouts.compute_repo_status(
        audit.eligible_repos, results["ingest"].rows, audit.files, results["flag"].rows
    )
    return JobResult(repo_status_df, counts)


def _update_tags(audit: Audit) -> JobResult:
    """Load any landed tag responses and plan the next tag lookups.

    Tags stay unloaded until responses land, so that a pin run fails instead of excluding repositories.
    """
    has_tag_responses = audit.landing.deliveries("tag_responses").exists()
    loaded_count = (
        catalogs.load_tags(audit, audit.store, refresh=True).counts["tags"]
        if has_tag_responses
        else 0
    )
    lookup_plan = catalogs.plan_tag_lookups(audit, audit.store)
    return JobResult(
        lookup_plan.rows, {"new_or_moved": loaded_count} | lookup_plan.counts
    )

"""Streaming jobs that track the operator's pull request statuses and repositories blocked by competing PRs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.times import utc_day
from workflow_audit.operators import ledger, pull_requests
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store
from workflow_audit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    held,
    start,
    await_termination,
)


def follow_statuses(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest status check for each pull request and return the ledger with those statuses applied.

    Checks are stored even if their URL is not in the ledger, as a check can arrive before its pull request's record.
    """
    changes = ledger.get_latest_statuses(
        audit.landing.stream("pr_status_checks", trigger.files_per_batch)
    )
    await_termination(
        start(
            changes,
            store,
            "statuses",
            lambda batch_df: store.upsert(tables.LIVE_STATUSES, batch_df),
            trigger,
        )
    )
    return ledger.apply_statuses(
        audit.ledger, store.read(tables.LIVE_STATUSES), audit.settings
    )


def count_daily_checks(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count distinct checks and distinct pull requests per day and status.

    Structured Streaming does not support distinct aggregations, so each check is exploded into one row for its ID
    and one for its URL. These rows are then deduplicated and counted.
    """
    checks = ledger.derive_check_statuses(
        audit.landing.stream("pr_status_checks", trigger.files_per_batch)
    )
    is_id_row = F.col("for_id")
    deduplicated_df = (
        checks.withColumn("for_id", F.explode(F.lit([True, False])))
        .select(
            utc_day("observed_at").alias("day"),
            "status",
            F.when(is_id_row, F.col("check_id")).alias("check_id"),
            F.when(~is_id_row, F.col("pr_url")).alias("pr_url"),
        )
        .dropDuplicates()
    )
    counts = deduplicated_df.groupBy("day", "status").agg(
        F.count("check_id").alias("check_count"), F.count("pr_url").alias("pr_count")
    )
    await_termination(
        start(
            counts,
            store,
            "daily-checks",
            lambda batch_df: store.upsert(tables.DAILY_CHECKS, batch_df),
            trigger,
        )
    )
    return store.read(tables.DAILY_CHECKS)


def follow_blocked_repos(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Track repositories with a competing pull request, re-evaluating only those affected by each micro-batch."""
    changes = pull_requests.flag_competing_prs(
        audit.landing.stream("pull_requests", trigger.files_per_batch),
        audit.landing.stream("pull_request_files", trigger.files_per_batch),
        audit.settings.operator_login,
    )

    def process_batch(batch_df: DataFrame) -> None:
        with held(batch_df) as flagged_prs, store.atomic():
            store.upsert(
                tables.LIVE_COMPETITORS,
                pull_requests.filter_competing_prs(flagged_prs),
                replacing=flagged_prs,
            )
            affected_repos = flagged_prs.select(REPO_COL).distinct()
            blocked_repos = pull_requests.blocked_repos(
                store.read(tables.LIVE_COMPETITORS).join(
                    affected_repos, REPO_COL, "semi"
                )
            )
            store.upsert(tables.LIVE_BLOCKED, blocked_repos, replacing=affected_repos)

    await_termination(start(changes, store, "blocked", process_batch, trigger))
    return store.read(tables.LIVE_BLOCKED)

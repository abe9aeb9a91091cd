"""Maintain the ledger of the operator's own pull requests and their current statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.operators.keyed import latest_by_key
from workflow_audit.settings import Mode, Settings

CHECK_ORDER = ["observed_at", "check_id"]


def get_latest_saves(records: DataFrame) -> DataFrame:
    """Return the latest saved record per pull request. A later record fully replaces an earlier one."""
    return latest_by_key(records, ["pr_url"], ["record_id"])


def get_unapplied_saves(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest saved records that are newer than the ledger's, so that a replay never reverts a row."""
    applied_ids = ledger.select("pr_url", F.col("record_id").alias("applied_id"))
    is_newer = F.isnull("applied_id") | (F.col("record_id") > F.col("applied_id"))
    return (
        get_latest_saves(records)
        .join(applied_ids, "pr_url", "left")
        .where(is_newer)
        .drop("applied_id")
    )


def derive_check_statuses(checks: DataFrame) -> DataFrame:
    """Derive each check's status. ``merged`` takes precedence because the code host reports merged PRs as closed."""
    status = F.when(F.col("merged"), "merged").otherwise(
        F.coalesce("state", F.lit("unknown"))
    )
    return checks.select("pr_url", status.alias("status"), *CHECK_ORDER)


def get_latest_statuses(checks: DataFrame) -> DataFrame:
    """Return the latest status per pull request, regardless of arrival order. Supports streaming input."""
    return latest_by_key(derive_check_statuses(checks), ["pr_url"], CHECK_ORDER)


def apply_statuses(
    ledger: DataFrame, statuses: DataFrame, settings: Settings
) -> DataFrame:
    """Add each pull request's mode and latest status to the ledger. Unchecked ones keep their existing status."""
    is_pin = F.col("branch_name").startswith(f"{settings.branch_prefix}/pin-")
    status = F.coalesce("status", "old_status")
    derived_cols = {
        "mode": F.when(is_pin, Mode.PIN.value).otherwise(Mode.UPGRADE.value),
        "status": status,
        "changed": ~status.eqNullSafe(F.col("old_status")),
    }
    return (
        ledger.withColumnRenamed("status", "old_status")
        .join(statuses, "pr_url", "left")
        .withColumns(derived_cols)
    )


def get_merged_pull_requests(
    refreshed_ledger: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return the currently merged pull requests with ``merged_seen_at``, when a check first observed the merge."""
    first_seen_merged = (
        derive_check_statuses(checks)
        .where(F.col("status") == "merged")
        .groupBy("pr_url")
        .agg(F.min("observed_at").alias("merged_seen_at"))
    )
    return refreshed_ledger.where(F.col("status") == "merged").join(
        first_seen_merged, "pr_url"
    )

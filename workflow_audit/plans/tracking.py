"""Queries for pull requests opened by the operator, covering the ledger, the tracker and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs import tracking
from workflow_audit.operators import followup, housekeeping, ledger, tracker
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings
from workflow_audit.sources.store import Store


def record_pull_requests(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the ledger after upserting all landed pull request records, flagging newly excluded repositories."""
    audit = Audit(spark, landing_dir, settings)
    recorded_prs = tracking.record(
        audit, Store.scratch(spark), adopt_tracker=False
    ).rows
    existing_exclusions = audit.exclusions.select(
        REPO_COL, F.lit(True).alias("closed_before")
    )
    return recorded_prs.join(existing_exclusions, REPO_COL, "left").select(
        "pr_url",
        REPO_COL,
        "branch_name",
        "created_at",
        "status",
        F.isnull("closed_before").alias("newly_excluded"),
    )


def pr_status_refresh(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each ledger row with its latest observed status and whether the status changed."""
    refreshed = tracking.refresh_ledger(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    ).rows
    return refreshed.select(
        "pr_url",
        REPO_COL,
        "created_at",
        "mode",
        "old_status",
        "status",
        "observed_at",
        "changed",
    )


def tracker_import(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Parse the pull requests in the manually maintained tracker into ledger rows."""
    return tracker.entries(
        Audit(spark, landing_dir, settings).tracker_lines, settings.host_url
    )


def tracker_refresh(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the tracker lines with refreshed statuses, preserving all other text."""
    return tracking.refresh_tracker(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    ).rows


def tracker_append(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the manually maintained tracker with missing pull requests appended and all statuses refreshed."""
    lines = tracking.append_tracker(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    ).rows
    return lines.withColumnRenamed("line_id", "line_number")


def tracker_report(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Render the ledger with current statuses as Markdown tracker lines."""
    lines = tracking.render_tracker(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    ).rows
    return lines.withColumnRenamed("line_id", "line_number")


def tracker_ledger_reconcile(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return discrepancies between the tracker and the refreshed ledger."""
    audit = Audit(spark, landing_dir, settings)
    return tracker.reconcile_with_ledger(
        tracker.entries(audit.tracker_lines, settings.host_url), audit.refreshed_ledger
    )


def pr_outcomes_by_week(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count merged, closed and open pull requests by creation week and mode."""
    audit = Audit(spark, landing_dir, settings)
    return followup.summarize_weekly_outcomes(audit.refreshed_ledger, audit.repos)


def pr_status_periods(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each pull request's status history, including reopenings."""
    return followup.compute_status_periods(Audit(spark, landing_dir, settings).checks)


def pr_backlog_daily(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count open, merged and closed pull requests as of each day."""
    audit = Audit(spark, landing_dir, settings)
    return followup.compute_daily_backlog(audit.ledger, audit.checks)


def merged_pr_followup(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Check whether merged pull requests took effect by comparing pre-merge and post-merge snapshots."""
    audit = Audit(spark, landing_dir, settings)
    merged_prs = ledger.get_merged_pull_requests(audit.refreshed_ledger, audit.checks)
    return followup.compute_merge_effects(
        merged_prs, audit.snapshots, audit.versioned_actions
    )


def obsolete_pull_requests(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find the operator's open pull requests that are obsolete or cannot be evaluated."""
    audit = Audit(spark, landing_dir, settings)
    flagged_usages = audit.flags()
    return housekeeping.find_obsolete_pull_requests(
        audit.refreshed_ledger, audit.repos, audit.findings, flagged_usages
    )


def lapsed_exclusions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find repositories that were excluded without receiving a proposal but would now qualify for one."""
    audit = Audit(spark, landing_dir, settings)
    temporary_exclusions = housekeeping.find_temporary_exclusions(
        audit.exclusions, audit.ledger
    )
    return housekeeping.find_lapsed_exclusions(
        temporary_exclusions, audit.flags(), audit.files, audit.blocked_repos, settings
    )

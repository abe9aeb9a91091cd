"""Streaming queries that process all available landing data and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings
from workflow_audit.sources.store import Store
from workflow_audit.streaming import catalogs, pull_requests, snapshots


def incremental_scan(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return usages from the latest snapshot of each monitored repository."""
    return snapshots.follow_usages(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )


def outdated_alert_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Emit one alert per repository and outdated action version found in any snapshot."""
    return snapshots.raise_alerts(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )


def tag_catalog_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each tag's current commit, first and last seen timestamps, and whether its commit ever changed."""
    return catalogs.follow_tags(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )


def eligible_repos_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return repositories eligible for scanning based on their latest observation."""
    return catalogs.follow_eligible_repos(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )


def status_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each pull request in the ledger with its latest status check."""
    statuses = pull_requests.follow_statuses(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )
    return statuses.select("pr_url", REPO_COL, "status", "observed_at", "check_id")


def status_daily_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count status checks and distinct pull requests checked, by day and status."""
    return pull_requests.count_daily_checks(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )


def blocked_repos_stream(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return repositories with a competing open pull request."""
    return pull_requests.follow_blocked_repos(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )

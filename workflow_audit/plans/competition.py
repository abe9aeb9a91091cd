"""Queries for competing open pull requests and pull request templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.operators import pull_requests, templates
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings


def workflow_prs(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return open pull requests that modify workflows, with one row per modified file."""
    return pull_requests.get_workflow_prs(
        *Audit(spark, landing_dir, settings).pull_request_feeds
    )


def open_pr_counts(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count each repository's open pull requests and how many of them modify workflows."""
    return pull_requests.count_open_prs(
        *Audit(spark, landing_dir, settings).pull_request_feeds
    )


def blocked_repos(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return repositories that already have an open pull request to upgrade or pin actions."""
    return Audit(spark, landing_dir, settings).blocked_repos


def pr_templates(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each repository's pull request template."""
    return templates.get_repo_templates(Audit(spark, landing_dir, settings).files)

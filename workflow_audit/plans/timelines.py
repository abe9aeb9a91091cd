"""Queries for the change history of tags, releases and repository workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.jobs import scanning
from workflow_audit.operators import history, releases, tags
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings
from workflow_audit.sources.store import Store


def moved_tags(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find tags that moved to a different commit and count the affected repositories."""
    audit = Audit(spark, landing_dir, settings)
    return tags.find_moved_tags(audit.landing.read("tag_responses"), audit.usages)


def major_release_impact(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find major versions released between marketplace fetches and count the repositories each made outdated."""
    audit = Audit(spark, landing_dir, settings)
    return releases.compute_major_release_impact(
        releases.get_stable_releases(audit.details), audit.usages
    )


def usage_changes(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return action additions, removals and version changes between consecutive snapshots."""
    audit = Audit(spark, landing_dir, settings)
    return history.compute_version_changes(audit.snapshots, audit.snapshot_usages)


def usage_history(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the action versions used by each repository, with their validity intervals."""
    return scanning.store_history(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    ).rows


def outdated_as_of_fetch(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count outdated usages per snapshot, based on the releases known as of its fetch time."""
    audit = Audit(spark, landing_dir, settings)
    return releases.count_outdated_as_of_fetch(
        audit.snapshots,
        audit.snapshot_usages,
        releases.get_stable_releases(audit.details),
    )

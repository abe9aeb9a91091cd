"""Reporting queries for action adoption, version pinning and upgrade priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.operators import (
    adoption,
    campaigns,
    outdated,
    pins,
    references,
    scan,
)
from workflow_audit.operators.tags import find_crawl_gaps
from workflow_audit.session import run_concurrently
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings


def action_adoption(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Summarize each action's adoption and how many repositories use an outdated version."""
    audit = Audit(spark, landing_dir, settings)
    usages_and_releases, repos = run_concurrently(
        spark, audit.usages_and_releases, lambda: audit.repos
    )
    return adoption.summarize_action_adoption(
        outdated.flag_outdated(*usages_and_releases), repos
    )


def major_version_spread(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute the distribution of each action's usages by major version."""
    return adoption.compute_major_distribution(
        Audit(spark, landing_dir, settings).flags()
    )


def repo_scorecard(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return one row of dependency health metrics per scanned repository."""
    return _build_scorecard(Audit(spark, landing_dir, settings))


def update_bot_coverage(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compare outdated action usage between repositories with and without an update bot."""
    audit = Audit(spark, landing_dir, settings)
    scorecards = _build_scorecard(audit)
    return adoption.summarize_bot_coverage(audit.findings, scorecards)


def ref_kind_rollup(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count pinned, tagged, floating and local usages per owner, with subtotals."""
    return adoption.rollup_version_kinds(Audit(spark, landing_dir, settings).usages)


def unknown_actions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return actions in use that the audit cannot evaluate, with the reason for each."""
    audit = Audit(spark, landing_dir, settings)
    usages, releases = audit.usages_and_releases()
    return adoption.find_unknown_actions(usages, audit.actions, releases)


def mixed_major_versions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find repositories that use multiple major versions of the same action."""
    return adoption.find_mixed_majors(Audit(spark, landing_dir, settings).usages)


def minor_version_lag(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find usages of an exact version that has a newer release within the same major version."""
    audit = Audit(spark, landing_dir, settings)
    return pins.compute_minor_version_lag(
        *run_concurrently(spark, lambda: audit.usages, lambda: audit.tags)
    )


def pinned_sha_audit(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Resolve pinned SHAs to tags to find outdated pins, untagged commits and misleading comments."""
    audit = Audit(spark, landing_dir, settings)
    findings, tags = run_concurrently(spark, lambda: audit.findings, lambda: audit.tags)
    return pins.audit_commit_pins(scan.usages(findings), tags, audit.versioned_actions)


def broken_references(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find unresolvable references: malformed values, removed workflows, missing local actions and unknown tags."""
    audit = Audit(spark, landing_dir, settings)
    usages, tags = run_concurrently(spark, lambda: audit.usages, lambda: audit.tags)
    return references.find_broken_references(
        usages, audit.files, tags, find_crawl_gaps(audit.landing.read("tag_responses"))
    )


def action_co_usage(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find pairs of actions that co-occur in at least five workflows."""
    return campaigns.co_usage(Audit(spark, landing_dir, settings).usages)


def upgrade_campaign_cover(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Use greedy set cover to select the ten actions whose upgrades cover the most repositories."""
    return campaigns.greedy_set_cover(Audit(spark, landing_dir, settings).mentions())


def _build_scorecard(audit: Audit) -> DataFrame:
    flagged_usages = outdated.flag_outdated(*audit.usages_and_releases())
    return adoption.build_scorecards(audit.findings, flagged_usages)

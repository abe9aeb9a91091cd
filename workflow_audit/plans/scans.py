"""Queries that find the actions in use and flag the outdated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import FILE_KEY, POSITION_KEY, REPO_COL
from workflow_audit.jobs import catalogs, scanning
from workflow_audit.operators import outdated, scan, verification
from workflow_audit.session import run_concurrently
from workflow_audit.settings import EXAMPLE_SETTINGS, Method, Mode, Settings
from workflow_audit.sources.store import Store


def workflow_files(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the YAML files in eligible repositories, marking each as a workflow or giving the reason it is not."""
    return scan.get_scanned_files(Audit(spark, landing_dir, settings).findings).select(
        *FILE_KEY, "status", "job_count"
    )


def action_usages(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return every ``uses`` value in every workflow, with its line and column."""
    return scanning.scan_checkouts(
        Audit(spark, landing_dir, settings), Store.scratch(spark), allow_empty=True
    ).rows


def uses_line_hits(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return YAML lines matching the ``uses`` pattern, including matches in comments and malformed files."""
    return Audit(spark, landing_dir, settings).scan_eligible(scan.line_hits)


def action_usages_first(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return usages found by the textual method, each attributed to the first line that references its action."""
    audit = Audit(spark, landing_dir, settings)
    return scanning.scan_checkouts(
        audit, Store.scratch(spark), Method.TEXTUAL, allow_empty=True
    ).rows


def outdated_actions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return all versioned usages, flagging those on an outdated major version."""
    audit = Audit(spark, landing_dir, settings)
    return scanning.flag_outdated(
        audit, Store.scratch(spark), allow_empty=True
    ).rows.drop("latest_version")


def outdated_actions_first(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Flag outdated usages with the textual method, reading the catalog and usages from the store."""
    audit = Audit.with_scratch_store(spark, landing_dir, settings)

    def load_and_scan() -> None:
        catalogs.load_repos(audit, audit.store)
        scanning.scan_checkouts(audit, audit.store, Method.TEXTUAL, allow_empty=True)

    with audit.store.atomic():
        run_concurrently(
            spark, load_and_scan, lambda: catalogs.load_actions(audit, audit.store)
        )
    return scanning.flag_outdated(
        audit, audit.store, Method.TEXTUAL, allow_empty=True
    ).rows.drop("latest_version")


def outdated_mentions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return actionable outdated usages with their target version and commit SHA, sorted by stars ascending."""
    audit = Audit(spark, landing_dir, settings)
    mentions, repos = run_concurrently(
        spark, lambda: audit.mentions(Mode.PIN), lambda: audit.repos
    )
    return (
        mentions.join(repos.select(REPO_COL, "stars"), REPO_COL, "left")
        .select(
            *POSITION_KEY,
            "action_name",
            "detected_version",
            "latest_version",
            "stars",
            "commit_sha",
        )
        .orderBy(F.asc_nulls_last("stars"), *POSITION_KEY)
    )


def composite_action_usages(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return action usages within composite actions, flagging the outdated ones."""
    audit = Audit(spark, landing_dir, settings)
    findings, releases = run_concurrently(
        spark, lambda: audit.findings, lambda: audit.versioned_actions
    )
    flagged_usages = outdated.flag_outdated(
        scan.get_composite_usages(findings), releases
    )
    return flagged_usages.select(
        *POSITION_KEY, "action_raw", "action_name", "action_version", "is_outdated"
    )


def scan_mode_diff(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compare outdated usages across methods to find the textual method's false negatives and false positives."""
    audit = Audit(spark, landing_dir, settings)
    exact, textual = run_concurrently(
        spark, lambda: audit.flags(Method.EXACT), lambda: audit.flags(Method.TEXTUAL)
    )
    return verification.compare_scans(exact, textual)

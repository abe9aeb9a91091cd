"""Queries for end-to-end audit runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.jobs.full_run import run_audit
from workflow_audit.operators import (
    actions,
    proposals,
    repos,
    rewrite,
    scan,
    summary,
    tags,
)
from workflow_audit.session import materialize
from workflow_audit.settings import EXAMPLE_SETTINGS, Mode, Settings


def audit_run(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Run the full audit, from catalog loading to upgrade proposals, and return each repository's outcome."""
    return run_audit(
        Audit.with_scratch_store(spark, landing_dir, settings), allow_empty=True
    ).rows


def run_summary(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return summary row counts for a run. Proposals are counted without rendering their text."""
    audit = Audit(spark, landing_dir, settings)
    mentions = materialize(audit.mentions(Mode.PIN))

    def get_proposed_outcomes(mode: Mode) -> DataFrame:
        patched_files = rewrite.patched_files(audit.files, mentions, mode)
        return proposals.outcomes(
            mentions, patched_files, audit.blocked_repos, mode
        ).where(F.col("outcome") == "proposed")

    pending_lookups = tags.get_pending_lookups(
        audit.versioned_actions, audit.tags, audit.landing.read("tag_responses")
    )
    rejects = repos.get_rejected_entries(audit.search_entries).unionByName(
        actions.find_rejects(audit.listings, audit.details)
    )
    return summary.count_rows(
        repo_catalog=audit.repos,
        eligible_repos=audit.eligible_repos,
        action_catalog=audit.actions,
        versioned_actions=audit.versioned_actions,
        tag_catalog=audit.tags,
        pending_tag_lookups=pending_lookups,
        validate_records=rejects,
        workflow_files=scan.get_scanned_files(audit.findings),
        action_usages=audit.usages,
        outdated_usages=audit.flags().where("is_outdated"),
        outdated_mentions=mentions,
        upgrade_proposals=get_proposed_outcomes(Mode.UPGRADE),
        pin_proposals=get_proposed_outcomes(Mode.PIN),
        status_changes=audit.refreshed_ledger.where("changed"),
    )

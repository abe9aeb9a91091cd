"""Queries for patched workflow files and pull request proposals."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs import proposing
from workflow_audit.operators import (
    diffs,
    proposals,
    pull_requests,
    rewrite,
    templates,
    verification,
)
from workflow_audit.operators.keyed import union_all
from workflow_audit.session import run_concurrently, materialize
from workflow_audit.settings import EXAMPLE_SETTINGS, Method, Mode, Settings
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store

_RUN_COLUMNS = ("run_time", "mode")


def upgrade_files(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return workflows with outdated versions upgraded to the latest release, preserving all other content."""
    return _get_patched_files(
        Audit(spark, landing_dir, settings), Mode.UPGRADE, Method.EXACT
    )


def pin_files(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return workflows with outdated versions pinned to commit SHAs, keeping the tag as a comment."""
    return _get_patched_files(
        Audit(spark, landing_dir, settings), Mode.PIN, Method.EXACT
    )


def upgrade_files_substring(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return workflows upgraded using substring replacement."""
    return _get_patched_files(
        Audit(spark, landing_dir, settings), Mode.UPGRADE, Method.TEXTUAL
    )


def pin_files_substring(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return workflows pinned using substring replacement."""
    return _get_patched_files(
        Audit(spark, landing_dir, settings), Mode.PIN, Method.TEXTUAL
    )


def rewrite_verification(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Rescan the patched files for every mode and method to verify the edits and detect regressions."""
    audit = Audit(spark, landing_dir, settings)
    run_concurrently(spark, audit.scan_for_both_methods, lambda: audit.tags)

    def patch_in_both_modes(method: Method) -> DataFrame:
        mentions = materialize(audit.mentions(Mode.PIN, method))
        return union_all(
            run_concurrently(
                spark,
                *(partial(build_variant, mentions, mode, method) for mode in Mode),
            )
        )

    def build_variant(mentions: DataFrame, mode: Mode, method: Method) -> DataFrame:
        files = rewrite.patched_files(audit.files, mentions, mode, method).drop(
            "old_content"
        )
        variant_name = (
            f"{mode}_files" if method == Method.EXACT else f"{mode}_files_substring"
        )
        return materialize(files.withColumn("rewrite", F.lit(variant_name)))

    variants = run_concurrently(
        spark, *(partial(patch_in_both_modes, method) for method in Method)
    )
    return verification.verify_patches(
        union_all(variants), audit.usages, audit.versioned_actions, audit.tags
    )


def patch_diffs(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return a unified diff for each upgraded or pinned file, for review or to apply to a clone."""
    audit = Audit(spark, landing_dir, settings)
    mentions = materialize(audit.mentions(Mode.PIN))
    return union_all(
        diffs.build_unified_diffs(
            rewrite.patched_files(audit.files, mentions, mode)
        ).select(F.lit(mode.value).alias("mode"), "*")
        for mode in Mode
    )


def edit_conflicts(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find files modified by both a proposed upgrade and an open pull request."""
    audit = Audit(spark, landing_dir, settings)
    patched_files = rewrite.patched_files(audit.files, audit.mentions(), Mode.UPGRADE)
    workflow_prs = pull_requests.get_workflow_prs(*audit.pull_request_feeds)
    return pull_requests.find_edit_conflicts(
        patched_files, workflow_prs, audit.blocked_repos
    )


def proposal_change_lines(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return numbered bullet points describing each repository's changes in both modes."""
    mentions = Audit(spark, landing_dir, settings).mentions(Mode.PIN)
    return proposals.number_change_lines(
        union_all(proposals.build_change_lines(mentions, mode) for mode in Mode)
    )


def upgrade_proposals(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Build one draft pull request per repository to upgrade its outdated actions."""
    drafts = proposing.propose(
        Audit(spark, landing_dir, settings), Store.scratch(spark), Mode.UPGRADE
    ).rows
    return proposals.assemble_proposals(drafts, Mode.UPGRADE).drop(
        *_RUN_COLUMNS, "changes"
    )


def pin_proposals(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Build one draft pull request per repository to pin its outdated actions to commit SHAs."""
    drafts = proposing.propose(
        Audit(spark, landing_dir, settings), Store.scratch(spark), Mode.PIN
    ).rows
    return proposals.assemble_proposals(drafts, Mode.PIN).drop(*_RUN_COLUMNS)


def proposals_substring(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the textual method's outcome and any proposal for each repository with a mention, in both modes."""
    audit = Audit(spark, landing_dir, settings)

    def compute_outcomes(mode: Mode, store: Store) -> DataFrame:
        drafts = proposals.assemble_proposals(
            proposing.propose(audit, store, mode, Method.TEXTUAL).rows, mode
        )
        outcomes = store.read(tables.OUTCOMES).select(
            REPO_COL, "mode", "mention_count", "file_count", "outcome"
        )
        return outcomes.join(
            drafts.select(REPO_COL, "title", "branch_name", "base", "changes"),
            REPO_COL,
            "left",
        )

    return _run_in_each_mode(spark, compute_outcomes)


def proposal_rebase(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Rebase the edits for each file with outdated usages onto its repository's latest snapshot, in both modes."""
    audit = Audit(spark, landing_dir, settings)
    return _run_in_each_mode(
        spark, lambda mode, store: proposing.rebase_edits(audit, store, mode).rows
    )


def exclusion_ledger(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return repositories excluded from proposals after a run in each mode, flagging those added by that run."""
    audit = Audit(spark, landing_dir, settings)

    def compute_exclusions(mode: Mode, store: Store) -> DataFrame:
        outcomes = proposing.record_outcomes(audit, store, mode).rows
        exclusions = store.read(tables.EXCLUSIONS).join(outcomes, REPO_COL, "left")
        return exclusions.select(
            F.lit(mode.value).alias("mode"),
            REPO_COL,
            "reason",
            F.isnotnull("outcome").alias("added"),
        )

    return _run_in_each_mode(spark, compute_exclusions)


def template_filled_bodies(
    spark: SparkSession,
    landing_dir: str,
    settings: Settings = EXAMPLE_SETTINGS,
    load_model: templates.ModelLoader | None = None,
) -> DataFrame:
    """Fill each repository's template with the proposal description, using a language model if given, else rules."""
    audit = Audit(spark, landing_dir, settings)

    def build_drafts(mode: Mode, store: Store) -> DataFrame:
        drafts = proposals.assemble_proposals(
            proposing.propose(audit, store, mode).rows, mode
        )
        return drafts.select(REPO_COL, "mode", "title", "body", "template")

    return templates.fill_pr_templates(
        _run_in_each_mode(spark, build_drafts), load_model
    )


def _get_patched_files(audit: Audit, mode: Mode, method: Method) -> DataFrame:
    return proposing.patch_files(audit, Store.scratch(audit.spark), mode, method).rows


def _run_in_each_mode(
    spark: SparkSession, run: Callable[[Mode, Store], DataFrame]
) -> DataFrame:
    """Call ``run`` concurrently for each mode with its own empty store and union the results."""
    return union_all(
        run_concurrently(
            spark, *(partial(run, mode, Store.scratch(spark)) for mode in Mode)
        )
    )

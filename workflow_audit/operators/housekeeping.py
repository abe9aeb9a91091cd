"""Find obsolete pull requests and lapsed exclusions. Both reports are advisory; no job acts on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL, is_workflow_path
from workflow_audit.operators import outdated, proposals, rewrite, scan
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.session import materialize
from workflow_audit.settings import Mode, Settings


def find_obsolete_pull_requests(
    ledger: DataFrame, repos: DataFrame, findings: DataFrame, flagged_usages: DataFrame
) -> DataFrame:
    """Return open pull requests whose repository is archived, or has workflows but no outdated ones any more.

    ``reason`` is ``archived``, ``up_to_date``, or ``unjudged`` if a versioned action has no known stable release to
    compare with. Only the first two justify withdrawing the pull request. A repository with an unreadable or invalid
    workflow is never reported as ``up_to_date`` or ``unjudged``.
    """
    status = F.col("status")
    is_unparsed_workflow = status.isin("unreadable", "invalid") & is_workflow_path(
        F.col("file_path")
    )
    workflow_files = scan.get_scanned_files(findings).where(
        (status == "workflow") | is_unparsed_workflow
    )
    usage_flags = flagged_usages.select(
        REPO_COL,
        "is_outdated",
        F.when(F.isnull("latest_major_version"), True).alias("unjudged"),
    )
    all_flags = union_all(
        [
            workflow_files.select(REPO_COL, is_unparsed_workflow.alias("is_outdated")),
            usage_flags,
        ]
    )
    none_outdated = ~F.bool_or("is_outdated")
    repo_summary = all_flags.groupBy(REPO_COL).agg(
        none_outdated.alias("quiet"), F.count("unjudged").alias("unjudged")
    )

    open_prs = ledger.where(status == "open").join(
        repos.select(REPO_COL, "archived"), REPO_COL
    )
    has_no_outdated = F.col("quiet")
    reason = first_matching_case(
        archived=F.col("archived"),
        up_to_date=has_no_outdated & (F.col("unjudged") == 0),
        unjudged=has_no_outdated,
    )
    classified_prs = lookup_join(open_prs, repo_summary, REPO_COL).select(
        "pr_url", REPO_COL, "mode", "created_at", reason.alias("reason")
    )
    return classified_prs.where(F.isnotnull("reason"))


def find_temporary_exclusions(exclusions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return exclusions with a transient reason for repositories that never received a pull request."""
    repos_with_prs = ledger.select(REPO_COL).distinct()
    return exclusions.where(F.col("reason").isin("blocked", "unchanged")).join(
        repos_with_prs, REPO_COL, "anti"
    )


def find_lapsed_exclusions(
    exclusions: DataFrame,
    flagged_usages: DataFrame,
    files: DataFrame,
    blocked: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the given exclusions whose repository would otherwise get an upgrade proposal."""
    mentions = materialize(
        lookup_join(
            outdated.filter_upgradable(flagged_usages, settings),
            exclusions,
            REPO_COL,
            "semi",
        )
    )
    outcomes = proposals.outcomes(
        mentions,
        rewrite.patched_files(files, mentions, Mode.UPGRADE),
        blocked,
        Mode.UPGRADE,
    )
    return exclusions.join(
        outcomes.where(F.col("outcome") == "proposed").drop("outcome"), REPO_COL
    )

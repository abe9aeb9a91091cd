"""Track existing open pull requests and detect those that compete with a proposal."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY, REPO_COL, is_workflow_path
from workflow_audit.functions.text import ascii_lower, strip
from workflow_audit.operators.keyed import latest_by_key, lookup_join, union_all
from workflow_audit.settings import Mode

PR_KEY = [REPO_COL, "pr_number"]
SIGHTING_ORDER = ["fetched_at", "sighting_id"]

# A title competes with a mode if it contains every substring of any entry. Substrings also match inside words: a false
# positive only suppresses a proposal, while a false negative sends a maintainer a duplicate.
COMPETING_TITLES = {
    Mode.UPGRADE: [("bump ",), ("chore(deps): update ",)],
    Mode.PIN: [("pin", "sha"), ("pin", "hash"), ("commit sha",), ("pin to exact",)],
}


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    return latest_by_key(sightings, PR_KEY, SIGHTING_ORDER)


def get_open_prs(sightings: DataFrame) -> DataFrame:
    return get_latest_sightings(sightings).where(F.col("state") == "open")


def get_changed_workflows(pr_files: DataFrame) -> DataFrame:
    path = F.col("filename")
    return (
        pr_files.where(is_workflow_path(path))
        .select(*PR_KEY, path.alias("file_modified"))
        .distinct()
    )


def get_workflow_prs(sightings: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Return one row per open pull request and workflow file that it changes."""
    pr_details = get_open_prs(sightings).select(*PR_KEY, "title", "html_url", "author")
    return lookup_join(get_changed_workflows(pr_files), pr_details, PR_KEY, "inner")


def count_open_prs(sightings: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Count each repository's open pull requests, those that change workflows, and the distinct workflows changed."""
    open_pr_keys = get_open_prs(
        sightings.select(*PR_KEY, *SIGHTING_ORDER, "state")
    ).select(*PR_KEY)
    return (
        lookup_join(get_changed_workflows(pr_files), open_pr_keys, PR_KEY, "semi")
        .groupBy(REPO_COL)
        .agg(
            F.count_distinct("pr_number").alias("workflow_pr_count"),
            F.count_distinct("file_modified").alias("workflow_file_count"),
        )
        .join(
            open_pr_keys.groupBy(REPO_COL).agg(F.count("*").alias("open_prs")),
            REPO_COL,
            "right",
        )
        .select(REPO_COL, "open_prs", "workflow_pr_count", "workflow_file_count")
        .fillna(0)
    )


def flag_competing_prs(
    sightings: DataFrame, pr_files: DataFrame, operator_login: str
) -> DataFrame:
    """Flag whether each pull request blocks an upgrade and whether it blocks a pin.

    A pull request blocks a mode if it is open, changes a workflow, and has a competing title or is the operator's own.
    The inputs are unioned and aggregated instead of joined, so they are partially aggregated before the shuffle and,
    when streaming, can arrive in any order.
    """
    normalized_title = strip(ascii_lower(F.coalesce("title", F.lit(""))))
    is_open = F.col("state") == "open"
    is_operator_pr = F.col("author").eqNullSafe(operator_login)
    competing_flags = [
        (is_open & (is_operator_pr | _is_competing_title(F.col("title"), mode))).alias(
            mode.value
        )
        for mode in Mode
    ]
    flagged_sightings = sightings.withColumn("title", normalized_title).select(
        *PR_KEY, F.struct(*SIGHTING_ORDER, *competing_flags).alias("sighting")
    )
    workflow_changes = pr_files.where(is_workflow_path(F.col("filename"))).select(
        *PR_KEY, F.lit(True).alias("changes_workflow")
    )

    latest_sighting = F.max("sighting")
    changes_workflow = F.bool_or("changes_workflow")
    blocking_flags = [
        (latest_sighting[mode.value] & changes_workflow)
        .eqNullSafe(True)
        .alias(f"blocks_{mode}")
        for mode in Mode
    ]
    return (
        union_all([flagged_sightings, workflow_changes])
        .groupBy(*PR_KEY)
        .agg(*blocking_flags)
    )


def filter_competing_prs(flagged_prs: DataFrame) -> DataFrame:
    return flagged_prs.where(F.col("blocks_upgrade") | F.col("blocks_pin"))


def blocked_repos(flagged_prs: DataFrame) -> DataFrame:
    """Return each blocked repository with its blocked modes and the lowest blocking pull request number per mode."""
    return (
        filter_competing_prs(flagged_prs)
        .groupBy(REPO_COL)
        .agg(
            *(F.bool_or(f"blocks_{mode}").alias(f"blocks_{mode}") for mode in Mode),
            *(
                F.min(F.when(F.col(f"blocks_{mode}"), F.col("pr_number"))).alias(
                    f"{mode}_pr"
                )
                for mode in Mode
            ),
        )
    )


def find_edit_conflicts(
    patched_files: DataFrame, workflow_prs: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Find upgraded files that open pull requests also change, and flag whether the upgrade is already blocked."""
    prs_per_file = workflow_prs.groupBy(
        REPO_COL, F.col("file_modified").alias("file_path")
    ).agg(F.count("*").alias("pr_count"), F.min("pr_number").alias("first_pr"))
    conflicts = patched_files.select(*FILE_KEY, "edit_count").join(
        prs_per_file, FILE_KEY
    )
    return lookup_join(conflicts, blocked, REPO_COL).select(
        *conflicts.columns,
        F.col("blocks_upgrade").eqNullSafe(True).alias("repo_blocked"),
    )


def _is_competing_title(title: Column, mode: Mode) -> Column:
    conditions = (
        reduce(operator.and_, map(title.contains, substrings))
        for substrings in COMPETING_TITLES[mode]
    )
    return reduce(operator.or_, conditions)

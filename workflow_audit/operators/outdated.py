"""Flag usages that are a major version behind, and select those eligible for a proposal.

Usages are skewed towards a few actions and one monorepo. They are joined only to stored tables, which Spark broadcasts
when they are small enough; otherwise, adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.names import REPO_COL
from workflow_audit.operators.scan import UNKNOWN_LINE
from workflow_audit.settings import Method, Settings


def flag_outdated(usages: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the action's latest release (null if unknown) and a non-null ``is_outdated`` flag to every usage."""
    releases = actions.select("action_name", "latest_version", "latest_major_version")
    is_outdated = versions.is_major_behind("action_version", "latest_major_version")
    return usages.join(releases, "action_name", "left").withColumn(
        "is_outdated", is_outdated
    )


def flags(
    usages: DataFrame, actions: DataFrame, method: Method = Method.EXACT
) -> DataFrame:
    """Return the usages that reference a version rather than a branch, commit or local path, with ``is_outdated``."""
    comparable_usages = usages.where(versions.is_comparable("action_version"))
    if method == Method.TEXTUAL:
        # Deduplicate because the first-line scan assigns the same line to all values that reference one action.
        comparable_usages = (
            comparable_usages.where(F.col("line_number") != UNKNOWN_LINE)
            .drop("action_raw")
            .distinct()
        )
    return flag_outdated(comparable_usages, actions)


def filter_upgradable(flagged_usages: DataFrame, settings: Settings) -> DataFrame:
    """Return the outdated usages whose repository and action are not on the configured denylists."""
    is_allowed = ~F.col(REPO_COL).isin(*settings.denied_repos) & ~F.col(
        "action_name"
    ).isin(*settings.denied_actions)
    return flagged_usages.where(F.col("is_outdated") & is_allowed).withColumnRenamed(
        "action_version", "detected_version"
    )


def mentions(
    flagged_usages: DataFrame, exclusions: DataFrame, settings: Settings
) -> DataFrame:
    """Return the outdated usages a proposal may change: not denylisted and not in an already processed repository."""
    return filter_upgradable(flagged_usages, settings).join(
        exclusions, REPO_COL, "anti"
    )


def with_commits(eligible_usages: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the commit SHA of the version in use, null if unknown. Pinning to it preserves the workflow's behaviour."""
    commits = tags.select(
        "action_name", F.col("tag").alias("detected_version"), "commit_sha"
    )
    return eligible_usages.join(commits, ["action_name", "detected_version"], "left")

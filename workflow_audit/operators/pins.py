"""Audit what the major version check misses: exact versions behind on minor or patch releases, and commit pins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import POSITION_KEY
from workflow_audit.functions.text import ascii_lower
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.operators.ordered import agg_following, with_running_aggregates


def compute_minor_version_lag(usages: DataFrame, tags: DataFrame) -> DataFrame:
    """Return full-version usages with newer releases in the same major, with the newest tag and ``releases_behind``.

    Running aggregates over the union of used and released versions avoid joining every usage to every tag.
    """
    version_key = ["action_name", "numbers"]
    exact_usages = usages.withColumn(
        "numbers", versions.parse_full_version("action_version")
    ).where(F.isnotnull("numbers"))
    releases = tags.select(
        "action_name", "tag", versions.parse_full_version("tag").alias("numbers")
    ).dropna()
    all_versions = (
        union_all([releases, exact_usages.select(*version_key)])
        .groupBy(*version_key)
        .agg(F.min("tag").alias("tag"))
    )

    is_release = F.isnotnull("tag")
    version_lags = with_running_aggregates(
        all_versions.withColumn("major", F.get("numbers", 0)),
        ["action_name", "major"],
        ["numbers"],
        releases_behind=agg_following(F.sum, is_release.cast("int")),
        newest=agg_following(F.max, F.when(is_release, F.struct("numbers", "tag"))),
    )
    return lookup_join(
        exact_usages,
        version_lags.where(F.col("releases_behind") > 0),
        version_key,
        "inner",
    ).select(
        *POSITION_KEY,
        "action_name",
        "action_version",
        F.col("newest.tag").alias("newest_tag"),
        "releases_behind",
    )


def audit_commit_pins(
    usages: DataFrame, tags: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each commit-pinned usage with the commit's most specific tag and whether the version comment matches."""
    commit_key = ["action_name", "commit_sha"]
    tags = tags.withColumn("commit_sha", ascii_lower("commit_sha"))
    longest_tags = tags.groupBy(*commit_key).agg(
        F.min_by("tag", F.struct(-F.length("tag"), "tag")).alias("matched_tag")
    )
    tracked_actions = tags.select(
        "action_name", F.lit(True).alias("tracked")
    ).distinct()
    tracked_actions = tracked_actions.join(
        actions.select("action_name", "latest_major_version"), "action_name", "left"
    )
    comment_tags = tags.withColumnsRenamed(
        {"tag": "comment_tag", "commit_sha": "commented_sha"}
    )

    pins = usages.where(versions.is_commit_sha("action_version")).withColumn(
        "commit_sha", ascii_lower("action_version")
    )
    resolved_pins = lookup_join(
        lookup_join(pins, longest_tags, commit_key), tracked_actions, "action_name"
    )
    verdict = first_matching_case(
        untracked=F.isnull("tracked"),
        untagged=F.isnull("matched_tag"),
        outdated=versions.parse_major("matched_tag")
        < versions.parse_major("latest_major_version"),
    ).otherwise("current")
    comment_matches = F.col("commented_sha").eqNullSafe(F.col("commit_sha"))
    return resolved_pins.join(
        comment_tags, ["action_name", "comment_tag"], "left"
    ).select(
        *POSITION_KEY,
        *commit_key,
        "matched_tag",
        verdict.alias("verdict"),
        "comment_tag",
        F.when(F.isnotnull("comment_tag"), comment_matches).alias("comment_matches"),
    )

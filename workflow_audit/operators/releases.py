"""Release history derived from successive marketplace fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.names import REPO_COL, full_name
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.operators.ordered import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from workflow_audit.session import materialize

_RESPONSE_ORDER = ["fetched_at", "response_id"]


def get_stable_releases(details: DataFrame) -> DataFrame:
    """Return the valid detail responses that report a stable release, with the major version parsed as a number."""
    return (
        details.where(F.isnull("reason"))
        .select(
            *_RESPONSE_ORDER,
            "slug",
            full_name("owner", "repo").alias("action_name"),
            "latest_version",
            versions.parse_major("latest_major_version").alias("major"),
        )
        .where(F.isnotnull("major"))
    )


def compute_major_release_impact(
    stable_releases: DataFrame, usages: DataFrame
) -> DataFrame:
    """For each response that raises a listing's highest major version, count the repositories on an older major."""
    release_history = with_running_aggregates(
        stable_releases.distinct(),
        ["slug"],
        _RESPONSE_ORDER,
        previous_major=agg_preceding(F.max, F.col("major")),
    )
    major_bumps = release_history.where(
        F.col("major") > F.col("previous_major")
    ).select(
        "response_id",
        "slug",
        "action_name",
        F.col("fetched_at").alias("seen_at"),
        "latest_version",
        "previous_major",
        F.col("major").alias("new_major"),
    )

    # A repository is counted once per release, under the highest major it uses below that release. Pre-aggregating by
    # that major and the next one used lets each release join to a few counts instead of every repository.
    used_majors = usages.select(
        REPO_COL,
        "action_name",
        versions.comparable_major("action_version").alias("major"),
    ).dropna()
    next_major = F.lead("major").over(
        Window.partitionBy(REPO_COL, "action_name").orderBy("major")
    )
    repo_counts = (
        used_majors.distinct()
        .withColumn("next_major", next_major)
        .groupBy("action_name", "major", "next_major")
        .count()
    )

    new_major = F.col("new_major")
    is_behind = (F.col("major") < new_major) & (
        F.coalesce("next_major", new_major) >= new_major
    )
    was_current = F.col("major") >= F.col("previous_major")
    return (
        major_bumps.join(repo_counts, "action_name", "left")
        .groupBy(*major_bumps.columns)
        .agg(
            F.zeroifnull(F.sum(F.when(is_behind, F.col("count")))).alias(
                "behind_repos"
            ),
            F.zeroifnull(F.sum(F.when(is_behind & was_current, F.col("count")))).alias(
                "newly_behind_repos"
            ),
        )
    )


def count_outdated_as_of_fetch(
    snapshots: DataFrame, snapshot_usages: DataFrame, stable_releases: DataFrame
) -> DataFrame:
    """Count each snapshot's outdated usages, based on the releases known when it was fetched.

    Avoids an as-of join by computing two timestamps per action and major version: when any release of the action was
    first seen, and when a higher major was first seen.
    """
    version_key = ["action_name", "major"]
    comparable_usages = snapshot_usages.withColumn(
        "major", versions.comparable_major("action_version")
    ).dropna(subset="major")
    usage_counts = materialize(
        comparable_usages.groupBy("snapshot_id", "fetched_at", *version_key).count()
    )

    first_seen_by_major = (
        union_all([stable_releases, usage_counts.select(*version_key)])
        .groupBy(*version_key)
        .agg(F.min("fetched_at").alias("seen_at"))
    )
    seen_at = F.col("seen_at")
    version_timestamps = with_running_aggregates(
        first_seen_by_major,
        ["action_name"],
        ["major"],
        lower_seen_at=agg_preceding(F.min, seen_at),
        overtaken_at=agg_following(F.min, seen_at),
    ).withColumn("known_at", F.least("lower_seen_at", seen_at, "overtaken_at"))

    snapshot_counts = (
        lookup_join(usage_counts, version_timestamps, version_key)
        .groupBy("snapshot_id")
        .agg(
            F.sum("count").alias("comparable_count"),
            F.sum(
                F.when(F.col("known_at") <= F.col("fetched_at"), F.col("count"))
            ).alias("judged_count"),
            F.sum(
                F.when(F.col("overtaken_at") <= F.col("fetched_at"), F.col("count"))
            ).alias("outdated_count"),
        )
    )
    return (
        snapshots.select("snapshot_id", REPO_COL, "fetched_at")
        .distinct()
        .join(snapshot_counts, "snapshot_id", "left")
        .fillna(0)
    )

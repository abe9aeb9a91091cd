"""Action usage reports, per action and per repository.

Each report pre-aggregates usages by a key that includes both the repository and the action. This avoids data skew,
since the raw rows of a popular action or a monorepo are never shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions import names, versions
from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.text import ascii_lower
from workflow_audit.operators import scan


def summarize_action_adoption(flagged_usages: DataFrame, repos: DataFrame) -> DataFrame:
    """Return each action's usage counts, the total stars of the repositories using it, and their outdated share."""
    per_action_repo = (
        flagged_usages.where(F.isnotnull("action_name"))
        .groupBy("action_name", REPO_COL)
        .agg(
            F.count("*").alias("usages"),
            F.count_distinct("file_path").alias("files"),
            F.bool_or("is_outdated").alias("behind"),
        )
    )
    return (
        per_action_repo.join(repos.select(REPO_COL, "stars"), REPO_COL, "left")
        .groupBy("action_name")
        .agg(
            F.sum("usages").alias("usage_count"),
            F.sum("files").alias("file_count"),
            F.count("*").alias("repo_count"),
            F.zeroifnull(F.sum("stars")).alias("star_reach"),
            F.count_if("behind").alias("outdated_repos"),
            (F.count_if("behind") / F.count("*")).alias("outdated_share"),
        )
    )


def compute_major_distribution(flagged_usages: DataFrame) -> DataFrame:
    """Count usages per action and major version.

    ``cumulative_share`` is the share of the action's usages affected by retiring that major version and all older ones.
    """
    per_major = (
        flagged_usages.groupBy(
            "action_name",
            "latest_major_version",
            versions.parse_major("action_version").alias("major"),
        )
        .agg(
            F.count("*").alias("usage_count"),
            F.count_distinct(REPO_COL).alias("repo_count"),
        )
        .where(F.isnotnull("major"))
    )
    action_window = Window.partitionBy("action_name")
    usage_sum = F.sum("usage_count")
    derived_columns = {
        "majors_behind": versions.parse_major("latest_major_version") - F.col("major"),
        "cumulative_share": usage_sum.over(action_window.orderBy("major"))
        / usage_sum.over(action_window),
    }
    return per_major.withColumns(derived_columns).drop("latest_major_version")


def build_scorecards(findings: DataFrame, flagged_usages: DataFrame) -> DataFrame:
    """Return one row per repository that has a workflow, with its usage, pinning and outdated-version metrics."""
    majors_behind = versions.parse_major("latest_major_version") - versions.parse_major(
        "action_version"
    )
    per_repo_action = flagged_usages.groupBy(REPO_COL, "action_name").agg(
        F.count("*").alias("usages"),
        F.count_if(versions.is_commit_sha("action_version")).alias("pinned"),
        F.count_if("is_outdated").alias("outdated"),
        F.max(F.when(F.col("is_outdated"), majors_behind)).alias("gap"),
    )
    most_outdated_first = F.when(
        F.col("outdated") > 0, F.struct(-F.col("outdated"), "action_name")
    )
    repo_metrics = per_repo_action.groupBy(REPO_COL).agg(
        F.sum("usages").alias("usage_count"),
        F.count("action_name").alias("action_count"),
        F.sum("pinned").alias("pinned_count"),
        F.sum("outdated").alias("outdated_count"),
        F.max("gap").alias("max_majors_behind"),
        F.min_by("action_name", most_outdated_first).alias("worst_action"),
    )
    workflow_counts = (
        scan.get_workflows(findings)
        .groupBy(REPO_COL)
        .agg(F.count("*").alias("workflow_count"))
    )
    count_columns = ["usage_count", "action_count", "pinned_count", "outdated_count"]
    return workflow_counts.join(repo_metrics, REPO_COL, "left").fillna(0, count_columns)


def rollup_version_kinds(usages: DataFrame) -> DataFrame:
    """Count usages by owner and ref kind, with subtotals and a grand total. ``*`` marks a rolled-up dimension."""
    action_raw = F.col("action_raw")
    ref_kind = first_matching_case(
        local=action_raw.startswith("./"),
        container=action_raw.startswith("docker://"),
        malformed=F.isnull("action_name"),
        commit=versions.is_commit_sha("action_version"),
        version=versions.is_stable("action_version"),
    ).otherwise("other")
    all_owners = F.isnull("owner")
    all_kinds = F.isnull("ref_kind")
    level = first_matching_case(
        total=all_owners & all_kinds, kind=all_owners, owner=all_kinds
    ).otherwise("owner_kind")
    return (
        usages.groupBy(REPO_COL, ref_kind.alias("ref_kind"))
        .count()
        .withColumn("owner", names.owner_of(REPO_COL))
        .cube("owner", "ref_kind")
        .agg(
            F.sum("count").alias("usage_count"),
            F.count_distinct(REPO_COL).alias("repo_count"),
        )
        .select(level.alias("level"), "*")
        .fillna("*")
    )


def find_unknown_actions(
    usages: DataFrame, catalog: DataFrame, stable_releases: DataFrame
) -> DataFrame:
    """Return actions in use whose version cannot be checked: no stable release, a case mismatch, or no listing."""
    is_workflow_call = (
        F.col("action_path").startswith(names.WORKFLOW_FOLDER).eqNullSafe(True)
    )
    used_actions = (
        usages.where(F.isnotnull("action_name") & ~is_workflow_call)
        .groupBy("action_name")
        .agg(
            F.count("*").alias("usage_count"),
            F.count_distinct(REPO_COL).alias("repo_count"),
        )
    )
    lowercase_name = ascii_lower("action_name").alias("folded")
    suggested_names = stable_releases.groupBy(lowercase_name).agg(
        F.min("action_name").alias("suggested_name")
    )
    listed_actions = catalog.select(
        names.full_name("owner", "repo").alias("action_name"),
        F.lit(True).alias("listed"),
    )
    reason = first_matching_case(
        unversioned=F.col("listed"), case_mismatch=F.isnotnull("suggested_name")
    )
    return (
        used_actions.join(stable_releases, "action_name", "anti")
        .join(listed_actions.distinct(), "action_name", "left")
        .select("*", lowercase_name)
        .join(suggested_names, "folded", "left")
        .withColumn("reason", reason.otherwise("unlisted"))
        .select("action_name", "reason", "suggested_name", "usage_count", "repo_count")
    )


def find_mixed_majors(usages: DataFrame) -> DataFrame:
    """Find actions used at multiple major versions within a repository, and count the usages below the highest one."""
    group_key = [REPO_COL, "action_name"]
    majors = usages.select(
        *group_key,
        "file_path",
        versions.comparable_major("action_version").alias("major"),
    ).dropna()
    grouped_counts = majors.groupingSets(
        [[*group_key, "major"], [*group_key, "file_path"]], *majors.columns
    ).count()
    total_usages = F.sum(F.when(F.isnotnull("major"), F.col("count")))
    return (
        grouped_counts.groupBy(*group_key)
        .agg(
            F.sort_array(F.collect_list("major")).alias("majors"),
            F.count("file_path").alias("file_count"),
            (total_usages - F.max_by("count", "major")).alias("lagging_usages"),
        )
        .where(F.size("majors") > 1)
        .withColumn("majors", F.array_join(F.col("majors").cast("array<string>"), ","))
    )


def summarize_bot_coverage(findings: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Summarize outdated usage by update bot setup: configured for actions, for other ecosystems only, or absent."""
    bot_setup = F.when(
        F.array_contains("update_ecosystems", "actions"), "actions"
    ).otherwise("other")
    bot_configs = scan.get_scanned_files(findings).where(
        F.col("file_path") == names.UPDATE_BOT_CONFIG
    )
    repo_setups = bot_configs.select(REPO_COL, bot_setup.alias("bot_setup"))
    outdated_repo_count = F.count_if(F.col("outdated_count") > 0)
    return (
        scorecards.join(repo_setups, REPO_COL, "left")
        .fillna({"bot_setup": "none"})
        .groupBy("bot_setup")
        .agg(
            F.count("*").alias("repo_count"),
            outdated_repo_count.alias("outdated_repos"),
            F.sum("usage_count").alias("usage_count"),
            F.sum("outdated_count").alias("outdated_count"),
            (outdated_repo_count / F.count("*")).alias("outdated_share"),
        )
    )

"""Track changes in a repository's action usages between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.text import null_if_empty
from workflow_audit.operators.keyed import lookup_join
from workflow_audit.operators.ordered import (
    agg_following,
    with_row_number,
    count_preceding,
    with_running_aggregates,
)

SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def build_timeline(snapshots: DataFrame) -> DataFrame:
    """Return each distinct snapshot, even if empty, with its ``position`` in its repository and the ``next`` one."""
    snapshot_keys = snapshots.select(REPO_COL, *SNAPSHOT_ORDER).distinct()
    return with_running_aggregates(
        snapshot_keys,
        [REPO_COL],
        SNAPSHOT_ORDER,
        position=count_preceding(),
        next=agg_following(F.min, F.struct(*SNAPSHOT_ORDER)),
    )


def compute_version_changes(
    snapshots: DataFrame, snapshot_usages: DataFrame
) -> DataFrame:
    """Return the old and new versions per snapshot, file and action, where they differ from the previous snapshot.

    Each version takes part in two diffs: as the new side for its own snapshot and as the old side for the next one.
    """
    new_side = F.when(
        F.col("position") > 0, F.struct(*SNAPSHOT_ORDER, F.lit(True).alias("is_new"))
    )
    old_side = F.col("next").withField("is_new", F.lit(False))
    diff_rows = _join_timeline(snapshots, snapshot_usages, "file_path").select(
        REPO_COL,
        "file_path",
        "action_name",
        "action_version",
        F.inline(F.array_compact(F.array(new_side, old_side))),
    )

    def collect_versions(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("action_version"))))

    group_key = ["snapshot_id", "file_path", "action_name", REPO_COL, "fetched_at"]
    is_new = F.col("is_new")
    change_type = first_matching_case(
        added=F.size("old") == 0, removed=F.size("new") == 0
    ).otherwise("changed")
    return (
        diff_rows.groupBy(*group_key)
        .agg(
            collect_versions(~is_new).alias("old"),
            collect_versions(is_new).alias("new"),
        )
        .where(F.col("old") != F.col("new"))
        .select(
            *group_key,
            change_type.alias("change"),
            null_if_empty(F.array_join("old", ",")).alias("old_versions"),
            null_if_empty(F.array_join("new", ",")).alias("new_versions"),
        )
    )


def compute_usage_periods(
    snapshots: DataFrame, snapshot_usages: DataFrame
) -> DataFrame:
    """Return the validity intervals of each action version per repository. A re-added version starts a new row."""
    version_key = [REPO_COL, "action_name", "action_version"]
    observations = with_row_number(
        _join_timeline(snapshots, snapshot_usages),
        version_key,
        ["position"],
        "sighting",
    )
    # Gaps and islands: snapshot position minus row number is constant within a run of consecutive snapshots.
    return (
        observations.groupBy(
            *version_key, (F.col("position") - F.col("sighting")).alias("run")
        )
        .agg(
            F.min_by("snapshot_id", "position").alias("first_snapshot_id"),
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next.fetched_at", "position").alias("valid_to"),
            F.count("*").alias("snapshot_count"),
        )
        .drop("run")
    )


def _join_timeline(
    snapshots: DataFrame, snapshot_usages: DataFrame, *extra_cols: str
) -> DataFrame:
    distinct_usages = (
        snapshot_usages.select(
            "snapshot_id", *extra_cols, "action_name", "action_version"
        )
        .dropna()
        .distinct()
    )
    return lookup_join(
        distinct_usages, build_timeline(snapshots), "snapshot_id", "inner"
    )

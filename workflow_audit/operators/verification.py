"""Validate the audit's own output by comparing the two scans and verifying patched files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY
from workflow_audit.operators import outdated, scan
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.session import repartition_by_row_count

_VERSION_KEY = ["action_name", "action_version"]
_FILES_PER_TASK = 40_000
_USAGES_PER_TASK = 150_000


def compare_scans(exact_flags: DataFrame, first_line_flags: DataFrame) -> DataFrame:
    """Return the first-line scan's false negatives (missed) and false positives (phantom) for outdated usages."""
    finding_key = [*FILE_KEY, "line_number", *_VERSION_KEY]
    flags_by_label = {"missed": exact_flags, "phantom": first_line_flags}
    combined = union_all(
        flags.where("is_outdated").select(*finding_key, F.lit(label).alias("side"))
        for label, flags in flags_by_label.items()
    )
    difference = F.when(F.min("side") == F.max("side"), F.min("side"))
    return (
        combined.groupBy(*finding_key)
        .agg(difference.alias("difference"))
        .dropna(subset="difference")
    )


def verify_patches(
    patched: DataFrame, usages: DataFrame, actions: DataFrame, tags: DataFrame
) -> DataFrame:
    """Rescan patched files and compare each with its original. ``rewrite`` identifies each variant of a file.

    A usage is damaged if its version is not in the original file and is neither the action's latest release nor one
    of its commits. Variants with identical content are scanned once, and a file's old and new usages are compared in
    a single shuffle. ``patched`` and ``usages`` are counted first, so they should be materialized tables.
    """
    variants = repartition_by_row_count(
        patched, FILE_KEY, patched.count(), _FILES_PER_TASK
    ).withColumn("content", F.col("new_content"))
    distinct_contents = variants.groupBy(*FILE_KEY, "content").agg(
        F.collect_list("rewrite").alias("rewrites")
    )
    is_workflow = F.col("status") == "workflow"
    outlines = scan.with_outline(distinct_contents)
    outlines = outlines.withColumns(
        {"still_workflow": is_workflow, "uses": F.when(is_workflow, F.col("uses"))}
    )
    commits = tags.select(
        "action_name",
        F.col("commit_sha").alias("action_version"),
        F.lit(True).alias("is_commit"),
    )
    new_usages = scan.flatten_outlines(outlines).withColumn(
        "is_usage", F.isnotnull("action_raw")
    )
    new_usages = lookup_join(
        new_usages.select(
            *FILE_KEY, *_VERSION_KEY, "rewrites", "still_workflow", "is_usage"
        ),
        commits.distinct(),
        _VERSION_KEY,
    )

    combined = outdated.flag_outdated(
        union_all([new_usages, usages.select(*FILE_KEY, *_VERSION_KEY)]), actions
    )
    is_original = F.isnull("rewrites")
    file_window = Window.partitionBy(*FILE_KEY)
    compared = (
        repartition_by_row_count(combined, FILE_KEY, usages.count(), _USAGES_PER_TASK)
        .withColumn(
            "in_original",
            F.max(is_original).over(Window.partitionBy(*FILE_KEY, *_VERSION_KEY)),
        )
        .withColumns(
            {
                "usages_before": F.count_if(is_original).over(file_window),
                "outdated_before": F.count_if(is_original & F.col("is_outdated")).over(
                    file_window
                ),
            }
        )
    )
    is_damaged = (
        F.isnotnull("action_version")
        & ~F.col("in_original")
        & F.isnull("is_commit")
        & ~F.col("action_version").eqNullSafe(F.col("latest_version"))
    )
    return (
        compared.withColumn("rewrite", F.explode("rewrites"))
        .groupBy("rewrite", *FILE_KEY, "still_workflow")
        .agg(
            F.max("usages_before").alias("usages_before"),
            F.count_if("is_usage").alias("usages_after"),
            F.max("outdated_before").alias("outdated_before"),
            F.count_if("is_outdated").alias("outdated_after"),
            F.count_if(is_damaged).alias("damaged_refs"),
        )
        .fillna(0)
    )

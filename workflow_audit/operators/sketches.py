"""Approximate counts from bounded-size sketches, for when an exact count is not worth shuffling every usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import names
from workflow_audit.functions.control import first_matching_case

# 2^14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8 %.
PRECISION_BITS = 14
# With this many counters, the error of a frequent-items count is below 0.03 % of all rows.
MAX_TRACKED_VERSIONS = 10_000
# Fan-in of the first stage of the two-stage sketch merge. Reduces a million input splits to a thousand sketches.
SKETCHES_PER_MERGE = 1_000


def reach_sketches(usages: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the repositories and files that use each action."""
    return (
        usages.where(F.isnotnull("action_name"))
        .groupBy("action_name")
        .agg(
            F.count("*").alias("usage_count"),
            F.hll_sketch_agg(F.xxhash64(names.REPO_COL), PRECISION_BITS).alias(
                "repo_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64(*names.FILE_KEY), PRECISION_BITS).alias(
                "file_sketch"
            ),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct repositories and files per action, per publisher and in total, using only the sketches."""
    level = first_matching_case(
        total=F.isnull("publisher"), publisher=F.isnull("action_name")
    ).otherwise("action")
    return (
        sketches.withColumn("publisher", names.owner_of("action_name"))
        .rollup("publisher", "action_name")
        .agg(
            F.sum("usage_count").alias("usage_count"),
            F.hll_sketch_estimate(F.hll_union_agg("repo_sketch")).alias(
                "repo_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("file_sketch")).alias(
                "file_estimate"
            ),
        )
        .select(
            level.alias("level"),
            F.coalesce("action_name", "publisher", F.lit("*")).alias("name"),
            "*",
        )
        .drop("publisher", "action_name")
    )


def find_frequent_versions(usages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find, in one pass, every action version with at least ``min_share`` of usages and none below half that share."""
    threshold = 0.75 * min_share
    versions = usages.select(
        F.concat("action_name", F.lit("@"), "action_version").alias("version")
    ).dropna()
    bucketed = versions.withColumn(
        "bundle", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    )
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(version, {MAX_TRACKED_VERSIONS})"
    ).alias("sketch")
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {MAX_TRACKED_VERSIONS})"
    ).alias("sketch")
    return (
        bucketed.groupBy("bundle")
        .agg(partial_sketch, F.count("*").alias("usages"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("usages").alias("total_usages"))
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")),
            "total_usages",
        )
        .where(F.col("count") >= threshold * F.col("total_usages"))
        .select(
            names.action_name(F.col("item")).alias("action_name"),
            names.action_version(F.col("item")).alias("action_version"),
            F.col("count").alias("count_estimate"),
            "total_usages",
        )
    )

"""Summary metrics for validating a run, a store or an ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import FILE_KEY, REPO_COL
from workflow_audit.operators.keyed import union_all
from workflow_audit.operators.repos import is_eligible
from workflow_audit.settings import Settings


def build_repo_funnel(
    repos: DataFrame,
    files: DataFrame,
    usages: DataFrame,
    flagged: DataFrame,
    outcomes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each catalogued repository's counts per stage and the stage at which it dropped out, if any."""
    marker = F.lit(1)
    count_columns = ["usage_count", "outdated_count", "mention_count", "patched_files"]
    stage_rows = union_all(
        [
            files.select(REPO_COL, marker.alias("files")),
            usages.select(REPO_COL, marker.alias("usage_count")),
            flagged.where("is_outdated").select(
                REPO_COL, marker.alias("outdated_count")
            ),
        ]
    )
    counts = stage_rows.groupBy(REPO_COL).agg(
        *(F.count(name).alias(name) for name in stage_rows.columns if name != REPO_COL)
    )
    repo_outcomes = outcomes.select(
        REPO_COL, "mention_count", F.col("file_count").alias("patched_files"), "outcome"
    )
    outcome = first_matching_case(
        ineligible=~is_eligible(settings),
        unfetched=F.col("files") == 0,
        current=F.col("outdated_count") == 0,
        excluded=F.col("mention_count") == 0,
    ).otherwise(F.col("outcome"))
    joined = (
        repos.join(counts, REPO_COL, "left")
        .join(repo_outcomes, REPO_COL, "left")
        .fillna(0, ["files", *count_columns])
    )
    return joined.select(REPO_COL, "stars", *count_columns, outcome.alias("outcome"))


def count_rows(**frames: DataFrame) -> DataFrame:
    """Return each DataFrame's name as ``metric`` and its row count as ``total``, even if it is empty."""
    total = F.count("*").alias("total")
    return union_all(
        df.agg(F.lit(name).alias("metric"), total) for name, df in frames.items()
    )


def count_non_null_values(**frames: DataFrame) -> DataFrame:
    """Return the row count and non-null count for each column of each DataFrame."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = F.map_from_arrays(
            F.lit(df.columns), F.array(*map(F.count, df.columns))
        )
        counts = df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            non_null_counts.alias("filled"),
        )
        return counts.select(
            "*", F.explode("filled").alias("column_name", "filled_count")
        )

    profiles = union_all(profile_table(name, df) for name, df in frames.items())
    return profiles.select("table_name", "column_name", "row_count", "filled_count")


def deliveries(feed: str, df: DataFrame) -> DataFrame:
    """Return the delivery count and array size per feed record. The first two columns must be an id and a timestamp."""
    id_column, timestamp_column = df.columns[:2]
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    entry_count = (
        F.array_size(array_columns[0]) if array_columns else F.lit(None).cast("int")
    )
    return df.groupBy(
        F.lit(feed).alias("source"), F.col(id_column).alias("record_id")
    ).agg(
        F.count("*").alias("deliveries"),
        F.max(timestamp_column).alias("event_at"),
        F.max(entry_count).alias("entry_count"),
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Compute file sizes and checksums, to compare an ingested corpus with its source without transferring contents."""
    return files.select(
        *FILE_KEY,
        F.isnotnull("content").alias("readable"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )

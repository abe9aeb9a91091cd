"""Resolve the checkouts in a delivery and report each repository's status after ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import FILE_KEY, REPO_COL
from workflow_audit.operators import repos, scan
from workflow_audit.operators.history import SNAPSHOT_ORDER
from workflow_audit.operators.keyed import latest_by_key, union_all
from workflow_audit.operators.prefilter import exclude_keys
from workflow_audit.session import materialize


def resolve_checkouts(
    files: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the repositories with a checkout (even an empty one) in ``files`` or ``snapshots``, and their files.

    A repository's latest snapshot takes precedence over its older snapshots and its standalone files.
    """
    latest_snapshots = materialize(
        latest_by_key(
            snapshots.select(REPO_COL, *SNAPSHOT_ORDER), [REPO_COL], SNAPSHOT_ORDER
        )
    )
    snapshot_files = scan.get_snapshot_files(
        snapshots, only=latest_snapshots.select("snapshot_id")
    )
    standalone_files = exclude_keys(files, latest_snapshots.select(REPO_COL))
    return materialize(
        repos.get_fetched_repos(union_all([files, latest_snapshots]))
    ), union_all([standalone_files, snapshot_files]).select(*files.columns)


def compute_repo_status(
    eligible_repos: DataFrame,
    delivered_repos: DataFrame,
    files: DataFrame,
    flagged_usages: DataFrame,
) -> DataFrame:
    """Return each repository's status.

    The columns are ``eligible``, ``delivered`` (in the current delivery), ``file_count`` and ``outdated`` (the number
    of outdated usages).
    """
    metric_sources = {
        "eligible": eligible_repos,
        "delivered": delivered_repos,
        "file_count": files.select(*FILE_KEY).distinct(),
        "outdated": flagged_usages.where("is_outdated"),
    }
    indicators = union_all(
        df.select(REPO_COL, F.lit(True).alias(name))
        for name, df in metric_sources.items()
    )
    counts = indicators.groupBy(REPO_COL).agg(
        *(F.count(name).alias(name) for name in metric_sources)
    )
    return counts.withColumns(
        {name: F.col(name) > 0 for name in ("eligible", "delivered")}
    )


def compare_deliveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the statuses after two deliveries, for each repository that is eligible or in either delivery.

    ``checkout`` is kept (first delivery only), added (second only), replaced (both) or none. ``pending`` is true if
    the repository is eligible and still has no files.
    """
    previous = before.select(
        REPO_COL,
        F.col("delivered").alias("held"),
        F.col("outdated").alias("outdated_before"),
    )
    in_first = F.col("held")
    in_second = F.col("delivered")
    joined = after.join(previous, REPO_COL, "full").fillna(False).fillna(0)
    return joined.where(F.col("eligible") | in_first | in_second).select(
        REPO_COL,
        first_matching_case(
            replaced=in_first & in_second, kept=in_first, added=in_second
        )
        .otherwise("none")
        .alias("checkout"),
        "file_count",
        (F.col("eligible") & (F.col("file_count") == 0)).alias("pending"),
        "outdated_before",
        F.col("outdated").alias("outdated_after"),
    )


def summarize_file_copies(copies: DataFrame, delivery_col: str) -> DataFrame:
    """Return each file's number of ``copies`` and their total ``bytes``. Duplicates within a delivery count once."""
    per_delivery = copies.groupBy(*FILE_KEY, delivery_col).agg(
        F.max(F.octet_length("content")).alias("bytes")
    )
    return per_delivery.groupBy(*FILE_KEY).agg(
        F.count("*").alias("copies"), F.zeroifnull(F.sum("bytes")).alias("bytes")
    )


def compute_freed_bytes(
    before: DataFrame,
    remaining_copies: DataFrame,
    current_files: DataFrame,
    delivery_col: str,
) -> DataFrame:
    """Return the previous and current copy counts, current digest and freed bytes of each file in ``before``.

    ``before`` is an earlier result of ``summarize_file_copies``.
    """
    after = summarize_file_copies(remaining_copies, delivery_col).toDF(
        *FILE_KEY, "stored_copies", "bytes_left"
    )
    digests = current_files.groupBy(*FILE_KEY).agg(
        F.max(F.sha2("content", 256)).alias("content_sha256")
    )
    return (
        before.join(after, FILE_KEY, "left")
        .join(digests, FILE_KEY, "left")
        .fillna(0)
        .select(
            *FILE_KEY,
            F.col("copies").alias("delivered_copies"),
            "stored_copies",
            "content_sha256",
            F.greatest(F.col("bytes") - F.col("bytes_left"), F.lit(0)).alias(
                "freed_bytes"
            ),
        )
    )

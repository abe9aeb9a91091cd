"""Follow-up reports on the operator's pull requests: outcomes, status history and merge impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.times import utc_day, utc_week
from workflow_audit.operators import outdated, scan
from workflow_audit.operators.history import SNAPSHOT_ORDER
from workflow_audit.operators.keyed import latest_by_key, union_all
from workflow_audit.operators.ledger import CHECK_ORDER, derive_check_statuses
from workflow_audit.operators.ordered import (
    agg_following,
    agg_preceding,
    count_preceding,
    with_running_aggregates,
)
from workflow_audit.session import checkpoint, materialize

PERCENTILES = (25, 50, 75, 90, 99)
_NAMED_STATUSES = ("merged", "closed", "open")


def summarize_weekly_outcomes(
    refreshed_ledger: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return status counts, merge rate and total stars of repositories with a merge, per creation week and mode."""
    count_exprs = {
        f"{status}_count": F.count_if(_status_category() == status)
        for status in (*_NAMED_STATUSES, "other")
    }
    count_exprs = {"pr_count": F.count("*")} | count_exprs
    per_repo = refreshed_ledger.groupBy(
        utc_week("created_at").alias("week_start"), "mode", REPO_COL
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    merged_count = F.sum("merged_count")
    return (
        per_repo.join(repos.select(REPO_COL, "stars"), REPO_COL, "left")
        .groupBy("week_start", "mode")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.try_divide(merged_count, merged_count + F.sum("closed_count")).alias(
                "merge_rate"
            ),
            F.zeroifnull(
                F.sum(F.when(F.col("merged_count") > 0, F.col("stars")))
            ).alias("merged_stars"),
        )
    )


def compute_status_periods(checks: DataFrame) -> DataFrame:
    """Collapse each pull request's consecutive checks with the same status into periods (gaps and islands)."""
    with_previous = with_running_aggregates(
        derive_check_statuses(checks).distinct(),
        ["pr_url"],
        CHECK_ORDER,
        previous=agg_preceding(F.max, F.struct(*CHECK_ORDER, "status")),
        later_checks=agg_following(F.sum, F.lit(1)),
    )
    period_starts = with_previous.where(
        ~F.col("status").eqNullSafe(F.col("previous.status"))
    ).drop("previous")
    periods = with_running_aggregates(
        period_starts,
        ["pr_url"],
        CHECK_ORDER,
        earlier_runs=count_preceding(),
        next=agg_following(F.min, F.struct(*CHECK_ORDER, "later_checks")),
    )
    return periods.select(
        "pr_url",
        (F.col("earlier_runs") + 1).cast("int").alias("period_number"),
        "status",
        F.col("observed_at").alias("started_at"),
        F.col("next.observed_at").alias("ended_at"),
        (F.col("later_checks") - F.coalesce("next.later_checks", F.lit(-1))).alias(
            "check_count"
        ),
    )


def compute_daily_backlog(ledger: DataFrame, checks: DataFrame) -> DataFrame:
    """Count the ledger's pull requests in each status for every day.

    A pull request emits deltas only on the days it was opened or checked: +1 for its new status and -1 for its previous
    one. Both windows (per pull request and global) therefore see at most one row per day, which keeps them small.
    """
    opened_prs = ledger.select(
        "pr_url", "status", utc_day("created_at").alias("opened_on")
    )
    daily_checks = latest_by_key(
        derive_check_statuses(checks).withColumn("day", utc_day("observed_at")),
        ["pr_url", "day"],
        CHECK_ORDER,
    )
    # Checks that predate a pull request are clamped to its opening day. The ledger status has no timestamp and sorts first.
    events = union_all(
        [daily_checks.join(opened_prs.drop("status"), "pr_url"), opened_prs]
    )
    daily_states = latest_by_key(
        events.withColumn("day", F.greatest("day", "opened_on")),
        ["pr_url", "day"],
        CHECK_ORDER,
    )

    transitions = daily_states.withColumn(
        "was",
        F.lag(_status_category()).over(Window.partitionBy("pr_url").orderBy("day")),
    )
    statuses = ("open", "merged", "closed", "other")
    daily_deltas = transitions.groupBy("day").agg(
        F.count_if(F.isnull("was")).alias("created"),
        *(
            (
                F.count_if(_status_category() == name)
                - F.count_if(F.col("was") == name)
            ).alias(name)
            for name in statuses
        ),
    )

    day_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        "created",
        F.sequence(
            "day", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
        ).alias("days"),
        *(F.sum(name).over(day_window).alias(name) for name in statuses),
    )
    return running_totals.select(
        "*", F.posexplode("days").alias("days_since", "day")
    ).select(
        "day",
        F.when(F.col("days_since") == 0, F.col("created"))
        .otherwise(0)
        .alias("created_count"),
        *(F.col(name).alias(f"{name}_count") for name in statuses),
    )


def compute_merge_time_quantiles(merged_prs: DataFrame) -> DataFrame:
    """Return approximate time-to-merge percentiles in seconds, per mode and overall, with at most 0.01% rank error."""
    wait_seconds = F.greatest(
        F.floor((F.unix_micros("merged_seen_at") - F.unix_micros("created_at")) / 1e6),
        F.lit(0),
    )
    per_mode = merged_prs.rollup("mode").agg(
        F.count("*").alias("pr_count"),
        F.percentile_approx(
            wait_seconds, [percent / 100 for percent in PERCENTILES], accuracy=10_000
        ).alias("waits"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "waits")).alias(
        "percent", "wait_seconds"
    )
    return (
        per_mode.select("*", quantiles)
        .select("mode", "percent", "pr_count", "wait_seconds")
        .fillna("all")
    )


def compute_merge_effects(
    merged_prs: DataFrame, snapshots: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count outdated and pinned usages before each merged pull request was opened and in a post-merge snapshot.

    Only the snapshots being compared are parsed.
    """
    snapshot_pairs = checkpoint(_join_snapshots_as_of(merged_prs, snapshots)).rows
    snapshot_ids = (
        snapshot_pairs.select(
            F.explode(F.array("before", "after")).alias("snapshot_id")
        )
        .dropna()
        .distinct()
    )
    flagged_usages = outdated.flag_outdated(
        scan.snapshot_usages(snapshots, only=snapshot_ids), actions
    )
    pinned_count = F.count_if(versions.is_commit_sha("action_version")).alias("pinned")
    snapshot_metrics = materialize(
        flagged_usages.groupBy("snapshot_id").agg(
            F.count_if("is_outdated").alias("outdated"), pinned_count
        )
    )
    for side in ("before", "after"):
        snapshot_pairs = snapshot_pairs.join(
            snapshot_metrics.toDF(side, f"outdated_{side}", f"pinned_{side}"),
            side,
            "left",
        )
    count_columns = [
        F.when(F.isnotnull(side), F.zeroifnull(f"{metric}_{side}")).alias(
            f"{metric}_{side}"
        )
        for metric in ("outdated", "pinned")
        for side in ("before", "after")
    ]
    return snapshot_pairs.select(
        "pr_url", REPO_COL, "mode", "merged_seen_at", *count_columns
    )


def _join_snapshots_as_of(merged_prs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join pull requests to snapshots by unioning both and ordering them by time within each repository."""
    snapshot_events = snapshots.select(
        REPO_COL,
        F.col("fetched_at").alias("at"),
        F.struct(*SNAPSHOT_ORDER).alias("snapshot"),
    ).distinct()
    pr_events = merged_prs.select(
        REPO_COL, F.col("created_at").alias("at"), "pr_url", "mode", "merged_seen_at"
    )
    snapshot = F.col("snapshot")
    # Snapshots have a null pr_url, so they sort before pull requests with the same timestamp.
    timeline = with_running_aggregates(
        union_all([snapshot_events, pr_events]),
        [REPO_COL],
        ["at", "pr_url", "snapshot"],
        earlier=agg_preceding(F.max, snapshot),
        later=agg_following(F.max, snapshot),
    )
    latest_snapshot = F.coalesce("later", "earlier")
    return timeline.where(
        latest_snapshot["fetched_at"] >= F.col("merged_seen_at")
    ).select(
        *pr_events.columns,
        F.col("earlier.snapshot_id").alias("before"),
        latest_snapshot["snapshot_id"].alias("after"),
    )


def _status_category() -> Column:
    return F.when(F.col("status").isin(*_NAMED_STATUSES), F.col("status")).otherwise(
        "other"
    )

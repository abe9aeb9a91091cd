"""Queries for sketch-based approximations and model predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.jobs import scanning
from workflow_audit.operators import followup, ledger, prediction, sketches
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings
from workflow_audit.sources.store import Store

# Pull requests newer than this are scored. Older ones have had time to be merged or closed and are used for training.
SETTLING_TIME = timedelta(days=30)


def approx_action_reach(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Estimate distinct repository and file counts per action, per publisher and across all actions."""
    result = scanning.store_sketches(
        Audit(spark, landing_dir, settings), Store.scratch(spark)
    )
    return sketches.estimate_reach(result.rows)


def approx_frequent_refs(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Estimate which action versions account for at least 0.5% of all usages."""
    return sketches.find_frequent_versions(Audit(spark, landing_dir, settings).usages)


def approx_merge_time_quantiles(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute approximate time-to-merge quantiles for proposals."""
    audit = Audit(spark, landing_dir, settings)
    return followup.compute_merge_time_quantiles(
        ledger.get_merged_pull_requests(audit.refreshed_ledger, audit.checks)
    )


def merge_likelihood(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Predict the merge probability of each recent pull request, training on older ones."""
    audit = Audit(spark, landing_dir, settings)
    return prediction.predict_merge_probability(
        audit.refreshed_ledger, audit.repos, settings.run_time - SETTLING_TIME
    )


def workflow_pr_classifier(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Predict the probability that a pull request modifies a workflow, training on those seen before the run month."""
    month_start = settings.run_time.replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )
    return prediction.predict_workflow_change_probability(
        *Audit(spark, landing_dir, settings).pull_request_feeds, month_start
    )

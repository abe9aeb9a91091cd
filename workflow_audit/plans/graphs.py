"""Graph queries over transitive dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.audit import Audit
from workflow_audit.operators import dependencies
from workflow_audit.settings import EXAMPLE_SETTINGS, Settings


def workflow_call_closure(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute the transitive closure of the workflow call graph."""
    return dependencies.compute_call_closure(
        dependencies.resolve_workflow_calls(
            Audit(spark, landing_dir, settings).findings
        )
    )


def inherited_outdated_actions(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find outdated actions that a repository inherits from external workflows and cannot fix itself."""
    audit = Audit(spark, landing_dir, settings)
    flagged_usages = audit.flags()
    return dependencies.find_inherited_outdated(
        dependencies.resolve_workflow_calls(audit.findings), flagged_usages
    )


def action_blast_radius(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count the repositories that a fault in each action would affect."""
    return dependencies.compute_blast_radius(
        Audit(spark, landing_dir, settings).findings
    )


def shared_workflow_groups(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Group repositories that share workflows and should be upgraded together."""
    return dependencies.find_shared_workflow_groups(
        dependencies.resolve_workflow_calls(
            Audit(spark, landing_dir, settings).findings
        )
    )


def action_dependency_rank(
    spark: SparkSession, landing_dir: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Rank actions and workflow host repositories by their centrality in the dependency graph."""
    return dependencies.rank_dependencies(Audit(spark, landing_dir, settings).findings)

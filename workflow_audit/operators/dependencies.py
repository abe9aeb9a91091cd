"""Transitive dependencies through reusable workflow calls and composite actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY, MANIFEST_NAMES, REPO_COL
from workflow_audit.operators import graph, scan
from workflow_audit.operators.keyed import union_all
from workflow_audit.session import materialize

RANK_ITERATIONS = 20
_CALLEE_KEY = ["called_repo", "called_path"]


def resolve_workflow_calls(findings: DataFrame) -> DataFrame:
    """Return the usages that reference a scanned workflow in the same or another repository, ignoring the version."""
    action_raw = F.col("action_raw")
    is_local = action_raw.startswith("./")
    references = scan.usages(findings).select(
        *FILE_KEY,
        F.when(is_local, F.col(REPO_COL))
        .otherwise(F.col("action_name"))
        .alias("called_repo"),
        F.when(is_local, F.substr(action_raw, F.lit(3)))
        .otherwise(F.col("action_path"))
        .alias("called_path"),
    )
    workflows = scan.get_workflows(findings).select(*FILE_KEY).toDF(*_CALLEE_KEY)
    return references.dropna().join(workflows, _CALLEE_KEY, "semi")


def compute_call_closure(direct_calls: DataFrame) -> DataFrame:
    """Return the transitive closure of the workflow call graph, with the minimum call depth for each pair."""
    paths = graph.shortest_paths(_build_call_edges(direct_calls))
    return paths.select("source.*", "target.*", "depth").toDF(
        *FILE_KEY, *_CALLEE_KEY, "depth"
    )


def find_inherited_outdated(
    direct_calls: DataFrame, flagged_usages: DataFrame
) -> DataFrame:
    """Find the outdated versions each repository inherits from other repositories' workflows, with the nearest source.

    The call graph is traversed per repository, so thousands of monorepo workflows calling the same workflow count once.
    """
    version_key = ["action_name", "action_version"]
    edges = materialize(_build_call_edges(direct_calls))
    reachable = graph.reach(
        edges.select(F.col("source.repo").alias("source"), "target"), edges
    )
    cross_repo = reachable.where(F.col("source") != F.col("target.repo"))
    callees = cross_repo.select("source", "target.*", "depth").toDF(
        REPO_COL, *_CALLEE_KEY, "depth"
    )
    outdated_usages = (
        flagged_usages.where("is_outdated")
        .select(*FILE_KEY, *version_key)
        .distinct()
        .toDF(*_CALLEE_KEY, *version_key)
    )
    return (
        callees.join(outdated_usages, _CALLEE_KEY)
        .groupBy(REPO_COL, *version_key)
        .agg(
            F.count("*").alias("source_count"),
            F.min("depth").alias("min_depth"),
            F.min(F.struct("depth", "called_repo"))["called_repo"].alias(
                "nearest_repo"
            ),
        )
    )


def compute_blast_radius(findings: DataFrame) -> DataFrame:
    """Count the repositories that run each action, directly or transitively through composite actions."""
    root_manifests = findings.where(F.col("file_path").isin(*MANIFEST_NAMES))
    return (
        graph.reach(
            _build_dependency_edges(scan.usages(findings)),
            _build_dependency_edges(scan.get_composite_usages(root_manifests)),
        )
        .groupBy(F.col("target").alias("action_name"))
        .agg(
            F.count_if(F.col("depth") == 1).alias("direct_repos"),
            F.count("*").alias("total_repos"),
            F.max("depth").alias("max_depth"),
        )
    )


def find_shared_workflow_groups(direct_calls: DataFrame) -> DataFrame:
    """Group repositories into connected components by workflow calls, each named after its first repository."""
    edges = direct_calls.select(
        F.col(REPO_COL).alias("source"), F.col("called_repo").alias("target")
    )
    return graph.connected_components(edges).toDF(REPO_COL, "group_name", "group_size")


def rank_dependencies(findings: DataFrame) -> DataFrame:
    """Run PageRank on the dependency graph. A repository and the action it publishes are a single node."""
    edges = union_all(
        [
            _build_dependency_edges(scan.usages(findings)),
            _build_dependency_edges(scan.get_composite_usages(findings)),
        ]
    )
    ranks = graph.page_rank(
        edges.where(F.col("source") != F.col("target")), RANK_ITERATIONS
    )
    return ranks.toDF("name", "dependents", "score")


def _build_call_edges(direct_calls: DataFrame) -> DataFrame:
    return direct_calls.select(
        F.struct(F.col(REPO_COL).alias("repo"), F.col("file_path").alias("path")).alias(
            "source"
        ),
        F.struct(
            F.col("called_repo").alias("repo"), F.col("called_path").alias("path")
        ).alias("target"),
    )


def _build_dependency_edges(usages: DataFrame) -> DataFrame:
    return usages.select(
        F.col(REPO_COL).alias("source"), F.col("action_name").alias("target")
    ).dropna()

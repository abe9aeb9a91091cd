"""Detect broken ``uses`` references. The outdated check skips them because it has nothing to compare them with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import names, versions
from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import POSITION_KEY, REPO_COL
from workflow_audit.operators.keyed import lookup_join
from workflow_audit.operators.repos import get_fetched_repos

_LOCAL, _CONTAINER = "./", "docker://"
# Checkouts may omit files outside this folder, so local actions elsewhere are not validated.
_VALIDATED_FOLDER = ".github/"
# Local references are scoped to their repository. All others resolve the same way wherever they appear.
_REFERENCE_KEY = ["scope", "action_raw"]


def find_broken_references(
    usages: DataFrame, files: DataFrame, tags: DataFrame, crawl_gaps: DataFrame
) -> DataFrame:
    """Return each usage with a broken reference, along with the first ``problem`` that applies.

    - malformed: it is not a local path, a container, or of the form owner/repo@version.
    - missing_workflow: it calls a workflow that is missing from the target repository's checkout.
    - missing_action: it points to a folder under its own ``.github`` that has no manifest.
    - unknown_tag: its version is numeric but is not in the action's complete tag list.

    Unverifiable references (no checkout, or a missing or incomplete tag list) are not reported. Unreadable files
    count as present. Each distinct reference is validated once, and only file paths are read, not contents.
    """
    scope = F.when(F.col("action_raw").startswith(_LOCAL), F.col(REPO_COL)).otherwise(
        ""
    )
    scoped_usages = usages.withColumn("scope", scope)
    references = scoped_usages.select(
        *_REFERENCE_KEY, "action_name", "action_path", "action_version"
    ).distinct()
    problems = _classify_problems(
        references, files, tags.join(crawl_gaps, "action_name", "anti")
    )
    return lookup_join(scoped_usages, problems, _REFERENCE_KEY, "inner").select(
        *POSITION_KEY, "action_raw", "problem"
    )


def _classify_problems(
    references: DataFrame, files: DataFrame, complete_tags: DataFrame
) -> DataFrame:
    action_raw = F.col("action_raw")
    target = F.col("target")
    is_local = action_raw.startswith(_LOCAL)
    local_path = F.rtrim(F.substr(action_raw, F.lit(len(_LOCAL) + 1)), F.lit("/"))
    enriched_refs = references.select(
        *_REFERENCE_KEY,
        F.when(is_local, F.col("scope"))
        .otherwise(F.col("action_name"))
        .alias(REPO_COL),
        F.when(is_local, local_path).otherwise(F.col("action_path")).alias("target"),
        F.col("action_version").alias("tag"),
    )
    known_tags = complete_tags.select(F.col("action_name").alias(REPO_COL), "tag")
    lookups_by_flag = {
        "has_checkout": get_fetched_repos(files),
        "has_target": _get_reference_targets(files),
        "has_tags": known_tags.select(REPO_COL).distinct(),
        "has_tag": known_tags,
    }
    for flag, lookup in lookups_by_flag.items():
        enriched_refs = lookup_join(
            enriched_refs, lookup.withColumn(flag, F.lit(True)), lookup.columns
        )

    is_target_missing = ~F.col("has_target")
    problem = first_matching_case(
        malformed=F.isnull(REPO_COL) & ~action_raw.startswith(_CONTAINER),
        missing_workflow=names.is_workflow_path(target)
        & F.col("has_checkout")
        & is_target_missing,
        missing_action=is_local
        & target.startswith(_VALIDATED_FOLDER)
        & ~names.is_yaml(target)
        & is_target_missing,
        unknown_tag=versions.is_stable("tag") & F.col("has_tags") & ~F.col("has_tag"),
    )
    return (
        enriched_refs.fillna(False, list(lookups_by_flag))
        .select(*_REFERENCE_KEY, problem.alias("problem"))
        .where(F.isnotnull("problem"))
    )


def _get_reference_targets(files: DataFrame) -> DataFrame:
    """Return each repository's valid reference targets: its workflows and the folders that contain a manifest."""
    path = F.col("file_path")
    file_name = names.last_segment(path)
    folder = F.left(path, F.length(path) - F.length(file_name) - 1)
    workflow_path = F.when(names.is_workflow_path(path), path)
    action_folder = F.when(
        file_name.isin(*names.MANIFEST_NAMES) & ~names.is_yaml(folder), folder
    )
    targets = F.explode(F.array(workflow_path, action_folder)).alias("target")
    return (
        files.where(path.startswith(_VALIDATED_FOLDER))
        .select(REPO_COL, targets)
        .dropna()
        .distinct()
    )

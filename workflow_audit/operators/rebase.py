"""Rebase an audit's edits onto files that have changed since the audit.

Edits are keyed by action and version rather than by position. An edit applies wherever the current file still uses that
version of the action, and is dropped if it no longer does. The rest of the file is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import FILE_KEY, POSITION_KEY, REPO_COL
from workflow_audit.operators import rewrite, scan
from workflow_audit.operators.history import SNAPSHOT_ORDER
from workflow_audit.operators.keyed import latest_by_key, lookup_join
from workflow_audit.session import materialize, save


def get_current_files(
    mentions: DataFrame, audited_files: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the mentioned files that still exist, with their current ``content`` and an ``is_as_audited`` flag.

    Uses each repository's latest snapshot, even if empty, and falls back to the audited checkout if there is none.
    Other files are filtered out at scan time. For refetched files, only a digest of the audited content is retained.
    """
    latest_snapshots = latest_by_key(
        snapshots.select(REPO_COL, *SNAPSHOT_ORDER), [REPO_COL], SNAPSHOT_ORDER
    ).select(REPO_COL, "snapshot_id")
    paths = save(
        lookup_join(mentions.select(*FILE_KEY).distinct(), latest_snapshots, REPO_COL)
    )
    audited_contents = materialize(rewrite.join_file_contents(audited_files, paths))

    refetched_files = scan.get_snapshot_files_by_path(
        snapshots, paths.rows.where(F.isnotnull("snapshot_id"))
    )
    digests = audited_contents.where(F.isnotnull("snapshot_id")).select(
        *FILE_KEY, F.sha2("content", 256).alias("audited_digest")
    )
    digest_matches = (F.sha2("content", 256) == F.col("audited_digest")).eqNullSafe(
        True
    )
    compared_files = refetched_files.join(digests, FILE_KEY, "left").select(
        *FILE_KEY, "content", digest_matches.alias("is_as_audited")
    )
    return compared_files.union(
        audited_contents.where(F.isnull("snapshot_id")).select(
            *FILE_KEY, "content", F.lit(True)
        )
    )


def rebase_mentions(mentions: DataFrame, current_files: DataFrame) -> DataFrame:
    """Return a mention for each current usage that matches an audited mention on file, action and version."""
    usages = scan.usages(scan.findings(current_files.select(*FILE_KEY, "content")))
    current_usages = usages.select(
        *POSITION_KEY, "action_name", F.col("action_version").alias("detected_version")
    )
    join_keys = [*FILE_KEY, "action_name", "detected_version"]
    target_columns = [
        name for name in ("latest_version", "commit_sha") if name in mentions.columns
    ]
    return current_usages.join(
        mentions.select(*join_keys, *target_columns).distinct(), join_keys
    )


def classify_rebase_outcomes(
    mentions: DataFrame, current_files: DataFrame, patched_files: DataFrame
) -> DataFrame:
    """Return each mentioned file with its ``outcome``, ``edit_count`` and, if edited, ``new_content``.

    The outcome is removed, unchanged, clean (edits applied to the audited content) or rebased (to changed content).
    """
    files = (
        mentions.select(*FILE_KEY)
        .distinct()
        .join(current_files.drop("content"), FILE_KEY, "left")
        .join(patched_files, FILE_KEY, "left")
    )
    outcome = first_matching_case(
        removed=F.isnull("is_as_audited"),
        unchanged=F.isnull("edit_count"),
        clean=F.col("is_as_audited"),
    ).otherwise("rebased")
    return files.select(
        *FILE_KEY,
        outcome.alias("outcome"),
        F.zeroifnull("edit_count").alias("edit_count"),
        "new_content",
    )


def get_unchanged_repos(rebased_files: DataFrame) -> DataFrame:
    """Return the repositories with no remaining edits, along with their exclusion ``reason``."""
    edit_counts = rebased_files.groupBy(REPO_COL).agg(
        F.sum("edit_count").alias("edits")
    )
    return edit_counts.where("edits = 0").select(
        REPO_COL, F.lit("unchanged").alias("reason")
    )

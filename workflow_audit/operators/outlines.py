"""Deduplicate file scans by content digest, so identical content is parsed once across all files and deliveries.

An outline (the parsed YAML) depends only on the file content. Caching it by digest lets it be reused for unchanged
refetched files and for all copies of a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY
from workflow_audit.operators import scan
from workflow_audit.session import materialize

DIGEST_COLUMN = "content_digest"


def digests(files: DataFrame) -> DataFrame:
    """Return each distinct file with its content replaced by a digest."""
    return files.select(*FILE_KEY, _content_digest()).distinct()


def compute_snapshot_digests(
    snapshots: DataFrame, snapshot_ids: DataFrame | None = None
) -> DataFrame:
    """Compute YAML file digests per distinct snapshot, optionally limited to ``snapshot_ids``, which must be unique."""
    return scan.scan_snapshots(
        snapshots,
        lambda files: files.select("*", _content_digest()).drop("content"),
        snapshot_ids,
    )


def parse_missing_outlines(
    files: DataFrame, file_digests: DataFrame, cached_outlines: DataFrame
) -> DataFrame:
    """Parse the outlines for the digests in ``file_digests`` that are missing from ``cached_outlines``.

    One representative file is selected per digest and parsed in the task that reads it.
    """
    file_id = F.xxhash64(*file_digests.drop(DIGEST_COLUMN).columns)
    representatives = file_digests.groupBy(DIGEST_COLUMN).agg(
        F.min(file_id).alias("file_id")
    )
    # Use a left join: the optimizer would push an anti join below the aggregate, where digests can be skewed.
    cache_misses = representatives.join(
        cached_outlines.select(DIGEST_COLUMN, "status"), DIGEST_COLUMN, "left"
    ).where(F.isnull("status"))
    ids_to_parse = materialize(cache_misses.select("file_id").distinct())

    def parse_outlines(selected_files: DataFrame) -> DataFrame:
        return scan.with_outline(
            selected_files.select("file_id", _content_digest(), "content")
        )

    return scan.scan_by_keys(
        ids_to_parse, files.withColumn("file_id", file_id), parse_outlines
    ).drop("file_id")


def findings(file_digests: DataFrame, cached_outlines: DataFrame) -> DataFrame:
    """Return the same result as ``scan.findings`` for these files, using their cached outlines."""
    return scan.flatten_outlines(
        file_digests.join(cached_outlines, DIGEST_COLUMN).drop(DIGEST_COLUMN)
    )


def filter_referenced_outlines(
    cached_outlines: DataFrame, file_digests: DataFrame
) -> DataFrame:
    """Return the cached outlines whose digest appears in ``file_digests``."""
    return cached_outlines.join(
        file_digests.select(DIGEST_COLUMN).distinct(), DIGEST_COLUMN, "semi"
    )


def _content_digest() -> Column:
    """Return the binary SHA-256 digest of the content, or an empty value for an unreadable file."""
    return F.unhex(F.coalesce(F.sha2("content", 256), F.lit(""))).alias(DIGEST_COLUMN)

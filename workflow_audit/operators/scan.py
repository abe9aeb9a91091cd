"""Extract action usages from file contents.

File contents dominate the audit's data volume, so a large corpus is never shuffled: each file is parsed into a
small outline in the task that reads it, and rows are deduplicated afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from workflow_audit.functions import names
from workflow_audit.functions.control import evaluate_once
from workflow_audit.functions.names import FILE_KEY, REPO_COL
from workflow_audit.operators.keyed import latest_by_key
from workflow_audit.operators.prefilter import (
    BROADCAST_LIMIT_BYTES,
    estimate_broadcast_bytes,
    bloom_prefilter,
    bloom_join,
)
from workflow_audit.session import repartition_if_small

USAGE_COLUMNS = [
    *names.POSITION_KEY,
    "action_raw",
    "action_name",
    "action_path",
    "action_version",
]
_FILE_METADATA_COLUMNS = ["status", "job_count", "update_ecosystems"]

# Patterns for the line search: line terminators, and an action reference within a line.
LINE_END_PATTERN = r"\R|[\x1C-\x1E]"
USES_LINE_PATTERN = r"uses:\p{IsWhite_Space}+([\w-]+/[\w-]+@[\w.-]+)"

# Sentinel values reported by the first-line scan when no line matches a value.
UNKNOWN, UNKNOWN_LINE = "Unknown", -1


def filter_yaml_files(files: DataFrame) -> DataFrame:
    return files.where(names.is_yaml(F.col("file_path")))


def scan_by_keys(
    keys: DataFrame,
    corpus: DataFrame,
    scan: Callable[[DataFrame], DataFrame],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Scan the corpus rows that match ``keys``, a single column of distinct repositories or snapshot ids.

    The corpus is filtered before the scan without a shuffle: with a broadcast semi join if the keys fit the broadcast
    limit, otherwise with a Bloom filter whose false positives are removed from the much smaller result.
    """
    (join_key,) = keys.columns
    if keys.agg(estimate_broadcast_bytes([join_key])).head()[0] <= broadcast_limit:
        return scan(
            repartition_if_small(corpus.join(F.broadcast(keys), join_key, "semi"))
        )
    # Use an inner join because the optimizer would push a semi join back down to the file contents.
    return scan(bloom_prefilter(corpus, keys, [join_key])).join(keys, join_key)


def with_outline(files: DataFrame) -> DataFrame:
    """Parse ``content`` as YAML and replace it with ``status``, ``job_count``, ``update_ecosystems`` and ``uses``.

    The status is unreadable, invalid, not_mapping, no_jobs or workflow. A malformed file never fails the job.
    """
    try:
        from workflow_audit.functions import workflow_yaml
    except ImportError as error:
        raise ImportError(
            "Scanning needs PyArrow, and PyYAML with libyaml, here and on every executor."
        ) from error
    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(workflow_yaml)

    other_fields = [field for field in files.schema if field.name != "content"]
    schema = StructType(
        [
            *other_fields,
            StructField("outline", from_arrow_type(workflow_yaml.OUTLINE_TYPE)),
        ]
    )
    validated = files.withColumn("content", F.try_validate_utf8("content"))
    return validated.mapInArrow(workflow_yaml.outline_batches, schema).select(
        *(f.name for f in other_fields), "outline.*"
    )


def findings(files: DataFrame) -> DataFrame:
    """Scan files into a flat, deduplicated findings table that the functions below query.

    Each file has one row per raw ``uses`` value, with its position and parsed parts, or one row of nulls if it has none.
    """
    return findings_from(with_outline(files))


def findings_from(outlines: DataFrame) -> DataFrame:
    """Build findings from already parsed outlines, with or without a ``hits`` column."""
    return flatten_outlines(outlines.drop("hits").distinct())


def flatten_outlines(outlines: DataFrame) -> DataFrame:
    """Flatten outlines into findings. Values are parsed once here so later filters push down to the stored columns."""
    action_raw = F.col("action_raw")
    remote_ref = F.when(F.col("is_remote"), action_raw)
    derived_columns = {
        "action_name": names.action_name(remote_ref),
        "action_path": names.action_path(remote_ref),
        "action_version": names.action_version(remote_ref),
        "is_first_of_file": F.zeroifnull("place") == 0,
    }
    return (
        outlines.select("*", F.posexplode_outer("uses").alias("place", "use"))
        .select("*", "use.*")
        .select("*", evaluate_once(is_remote=names.is_action_reference(action_raw)))
        .withColumns(derived_columns)
        .drop("uses", "use", "place", "after_non_string", "is_remote")
    )


def get_scanned_files(findings_df: DataFrame) -> DataFrame:
    return findings_df.where("is_first_of_file").select(
        *FILE_KEY, *_FILE_METADATA_COLUMNS
    )


def get_workflows(findings_df: DataFrame) -> DataFrame:
    return get_scanned_files(findings_df).where(F.col("status") == "workflow")


def usages(findings_df: DataFrame) -> DataFrame:
    """Return the job-level and step-level ``uses`` values of workflows."""
    return _get_uses_values(findings_df.where(F.col("status") == "workflow"))


def get_composite_usages(findings_df: DataFrame) -> DataFrame:
    """Return the step-level ``uses`` values of composite actions, whose manifests have no jobs."""
    is_manifest = names.last_segment("file_path").isin(*names.MANIFEST_NAMES)
    return _get_uses_values(
        findings_df.where((F.col("status") == "no_jobs") & is_manifest)
    )


def snapshot_usages(snapshots: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return the usages of each distinct snapshot, optionally filtered to the distinct ids in ``only``."""
    return usages(flatten_outlines(scan_snapshots(snapshots, with_outline, only)))


def get_snapshot_yaml_entries(snapshots: DataFrame) -> DataFrame:
    """Return every YAML entry in the snapshots, including duplicates."""
    return filter_yaml_files(_explode_snapshot_entries(snapshots))


def scan_snapshots(
    snapshots: DataFrame,
    parse_contents: Callable[[DataFrame], DataFrame],
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per snapshot and YAML file. ``parse_contents`` replaces the contents before deduplication."""

    def scan(files: DataFrame) -> DataFrame:
        return _deduplicate_entries(parse_contents(files))

    return (
        scan(get_snapshot_yaml_entries(snapshots))
        if only is None
        else scan_by_keys(only, get_snapshot_yaml_entries(snapshots), scan)
    )


def get_snapshot_files(snapshots: DataFrame, only: DataFrame) -> DataFrame:
    """Return all files, regardless of extension, for the distinct snapshot ids in ``only``."""
    return scan_by_keys(
        only, _explode_snapshot_entries(snapshots), _deduplicate_entries
    )


def get_snapshot_files_by_path(snapshots: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the files that match the materialized table ``paths`` on ``snapshot_id`` and ``file_path``."""
    return _deduplicate_entries(
        bloom_join(
            _explode_snapshot_entries(snapshots),
            paths,
            ["snapshot_id", "file_path"],
            "semi",
        )
    )


def line_hits(files: DataFrame) -> DataFrame:
    """Return the first regex match for an action usage on each line, including in comments and invalid YAML."""
    lines = files.select(
        *FILE_KEY,
        F.posexplode(F.split("content", LINE_END_PATTERN)).alias("index", "line"),
    )
    candidates = lines.where(F.col("line").contains("uses:"))
    hit = F.col("hit")
    return (
        candidates.select(
            *FILE_KEY,
            "index",
            evaluate_once(hit=F.regexp_extract("line", USES_LINE_PATTERN, 1)),
        )
        .where(hit != "")
        .distinct()
        .select(
            *FILE_KEY,
            (F.col("index") + 1).alias("line_number"),
            names.action_name(hit).alias("action_name"),
            names.action_version(hit).alias("action_version"),
        )
    )


def first_line_usages(files: DataFrame) -> DataFrame:
    """Return each distinct ``uses`` value per workflow, attributed to the first line that references the same action.

    The version also comes from that line, even if it is a comment. Values after a file's first non-string ``uses``
    are ignored. Line hits and parsed values are extracted in a single pass and combined in a single shuffle.
    """
    return first_line_usages_from(with_outline_and_hits(files))


def with_outline_and_hits(files: DataFrame) -> DataFrame:
    """Apply ``with_outline`` and add the line search ``hits``, so the result can feed either scan."""
    line_matches = F.transform(
        F.split("content", LINE_END_PATTERN),
        lambda line, index: F.struct(
            (index + 1).alias("line_number"),
            F.when(
                line.contains("uses:"), F.regexp_extract(line, USES_LINE_PATTERN, 1)
            ).alias("text"),
        ),
    )
    return with_outline(
        files.withColumn("hits", F.filter(line_matches, lambda hit: hit["text"] != ""))
    )


def first_line_usages_from(outlines: DataFrame) -> DataFrame:
    """Build first-line usages from precomputed outlines and hits."""
    parsed_values = F.transform(
        F.filter("uses", lambda usage: ~usage["after_non_string"]),
        lambda usage: F.struct(
            F.lit(None).cast("int").alias("line_number"),
            usage["action_raw"].alias("text"),
        ),
    )
    combined = outlines.where(F.col("status") == "workflow").select(
        *FILE_KEY, F.inline(F.concat("hits", parsed_values))
    )

    text = F.col("text")
    is_hit = F.isnotnull("line_number")
    name = F.when(text.contains("@"), names.strip_version(text)).otherwise(
        F.left(text, F.length(text) - 1)
    )
    per_name = combined.groupBy(*FILE_KEY, name.alias("name")).agg(
        F.min("line_number").alias("first_line"),
        F.min_by(text, "line_number").alias("hit"),
        F.collect_set(F.when(~is_hit, text)).alias("values"),
    )
    return per_name.select(
        *FILE_KEY,
        F.explode("values").alias("action_raw"),
        F.coalesce(names.action_name(F.col("hit")), F.lit(UNKNOWN)).alias(
            "action_name"
        ),
        F.coalesce(names.action_version(F.col("hit")), F.lit(UNKNOWN)).alias(
            "action_version"
        ),
        F.coalesce("first_line", F.lit(UNKNOWN_LINE)).alias("line_number"),
    )


def _explode_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    entries = snapshots.select(
        "snapshot_id",
        REPO_COL,
        "fetched_at",
        F.posexplode("files").alias("index", "file"),
    )
    return entries.select("*", "file.*").drop("file").where(F.isnotnull("file_path"))


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and file path, keeping the last entry."""
    return latest_by_key(entries, ["snapshot_id", "file_path"], ["index"]).drop("index")


def _get_uses_values(findings_df: DataFrame) -> DataFrame:
    return findings_df.where(F.isnotnull("line_number")).drop(
        "is_first_of_file", *_FILE_METADATA_COLUMNS
    )

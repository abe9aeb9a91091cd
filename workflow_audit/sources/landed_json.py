"""Incremental ingestion of feeds landed as JSON Lines.

Crawlers keep appending to their files, and a killed crawler leaves a truncated line, which must not fail the load.
Each line is therefore keyed by its file and digest. When a file changes, only occurrences of a line beyond the count
already ingested are loaded. This holds whether the file grew, was touched or rewritten, or had its last line completed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workflow_audit.functions.control import evaluate_once
from workflow_audit.functions.json_text import object_keys
from workflow_audit.functions.text import strip
from workflow_audit.operators.keyed import earliest_by_key
from workflow_audit.operators.prefilter import bloom_join, exclude_keys
from workflow_audit.session import materialize, save
from workflow_audit.sources.landing import FEED_SCHEMAS

# The columns that identify a file version and a line, respectively.
FILE_STATE_SCHEMA = "source_file STRING, source_bytes BIGINT, source_millis BIGINT"
LINE_KEY_SCHEMA = "source_file STRING, line_digest BINARY"
# Sort key that orders lines by file path, then by position within the file.
LINE_POSITION_COLUMN = "line_place"

_FILE_COLUMN = "source_file"
_LINE_KEY = [_FILE_COLUMN, "line_digest"]
_CORRUPT_RECORD_COLUMN = "_corrupt_line"


def list_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List files recursively as ``FILE_STATE_SCHEMA`` rows, without opening them."""
    files = spark.read.format("binaryFile").load(source_dir, recursiveFileLookup=True)
    return files.select(
        _source_file_path(),
        F.col("length").alias("source_bytes"),
        _modification_time_millis().alias("source_millis"),
    )


def read_lines(source_dir: str, files: DataFrame) -> DataFrame:
    """Read the non-blank lines of the listed files into ``raw``. Files older than all listed files are not opened."""
    min_mtime = files.agg(F.min("source_millis")).head()[0]
    raw = F.col("value")
    lines = files.sparkSession.read.text(source_dir, recursiveFileLookup=True).where(
        _modification_time_millis() >= F.lit(min_mtime)
    )
    position = F.struct(
        _source_file_path(),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"),
    )
    columns = (
        _source_file_path(),
        F.unhex(F.sha2(raw, 256)).alias("line_digest"),
        position.alias(LINE_POSITION_COLUMN),
        raw.alias("raw"),
    )
    return (
        lines.where(strip(raw) != "").select(*columns).join(files, _FILE_COLUMN, "semi")
    )


def filter_unprocessed_lines(
    lines: DataFrame, files: DataFrame, processed_keys: DataFrame
) -> DataFrame:
    """Return the lines of the listed files, minus one occurrence per ``LINE_KEY_SCHEMA`` row in ``processed_keys``.

    New files pass through unchanged. For other files, digests are counted first so that only new lines are shuffled.
    """
    processed_counts = save(
        processed_keys.join(files, _FILE_COLUMN, "semi")
        .groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("taken"))
    )
    if not processed_counts.row_count:
        return lines
    seen_files = materialize(processed_counts.rows.select(_FILE_COLUMN).distinct())
    line_counts = (
        lines.join(seen_files, _FILE_COLUMN, "semi")
        .groupBy(*_LINE_KEY)
        .count()
        .join(processed_counts.rows, _LINE_KEY, "left")
    )
    missing_counts = line_counts.select(
        *_LINE_KEY, (F.col("count") - F.zeroifnull("taken")).alias("missing")
    ).where("missing > 0")
    distinct_lines = earliest_by_key(
        bloom_join(lines, materialize(missing_counts), _LINE_KEY),
        _LINE_KEY,
        [LINE_POSITION_COLUMN],
    )
    new_lines = distinct_lines.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "missing"))
    ).drop("missing", "copy")
    return exclude_keys(lines, seen_files).unionByName(materialize(new_lines))


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each line into a typed ``record`` column, which is null if the line does not match the feed's schema.

    A valid line contains exactly one JSON object with a non-null value for the feed's first field, the record key.
    Fields that are not in the schema are ignored.
    """
    parsed = F.from_json(
        "raw",
        f"{FEED_SCHEMAS[feed]}, {_CORRUPT_RECORD_COLUMN} STRING",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    parsed_lines = lines.select(
        "*", evaluate_once(typed=parsed, keys=object_keys("raw"))
    )
    record = F.col("typed")
    key_field = StructType.fromDDL(FEED_SCHEMAS[feed]).names[0]
    is_valid = (
        F.isnotnull("keys")
        & record[_CORRUPT_RECORD_COLUMN].isNull()
        & record[key_field].isNotNull()
    )
    return parsed_lines.select(
        *lines.columns,
        F.when(is_valid, record.dropFields(_CORRUPT_RECORD_COLUMN)).alias("record"),
    )


def get_valid_records(lines: DataFrame) -> DataFrame:
    return lines.where(F.isnotnull("record")).select(
        "record.*", *_LINE_KEY, LINE_POSITION_COLUMN
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.isnull("record")).select(*_LINE_KEY, "raw")


def _source_file_path() -> Column:
    return F.col("_metadata.file_path").alias(_FILE_COLUMN)


def _modification_time_millis() -> Column:
    return F.unix_millis("_metadata.file_modification_time")

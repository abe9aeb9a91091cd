"""Read and write usages as JSON Lines or one JSON array per file, for exchange with tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.sources.store import Table

ROWS_PER_ARRAY = 20_000


def write_lines(rows: DataFrame, folder: str) -> None:
    rows.write.json(folder)


def write_arrays(
    rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_ARRAY
) -> None:
    """Write JSON array files of about ``rows_per_file`` rows. Rows are hash-bucketed to avoid skew from monorepos."""
    file_count = rows.count() // rows_per_file + 1
    buckets = rows.groupBy(F.pmod(F.xxhash64(*rows.columns), F.lit(file_count)))
    json_arrays = buckets.agg(
        F.to_json(F.collect_list(F.struct(*rows.columns))).alias("value")
    )
    json_arrays.select("value").write.option("maxRecordsPerFile", 1).text(folder)


def read(
    spark: SparkSession, folder: str, table: Table, indented: bool = False
) -> DataFrame:
    """Read all files under ``folder``, in either layout, and deduplicate the rows. Malformed files raise an error.

    Multiline arrays require ``indented`` and cannot be mixed with JSON Lines.
    """
    reader = spark.read.schema(table.schema).options(
        recursiveFileLookup=True, multiLine=indented, mode="FAILFAST"
    )
    return reader.json(folder).distinct()

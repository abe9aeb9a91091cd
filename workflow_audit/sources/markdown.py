"""Read and write Markdown documents as rows of ``line_id`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.operators.ordered import with_row_number


def write(lines: DataFrame, output_dir: str) -> None:
    """Write part files that form the document when concatenated in name order. A small document produces one file."""
    lines.orderBy("line_id").select("line").write.text(output_dir)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a directory of part files, numbering the lines from 1."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    return with_row_number(
        lines, [], ["file_path", "file_block_start", "place_in_block"], "line_id"
    ).select("line_id", "line")

"""Common schema for rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_rejected_records(
    records: DataFrame,
    source: str,
    record_id_col: str,
    position: Column,
    raw_value: Column,
) -> DataFrame:
    """Return the deduplicated records that have a rejection ``reason``, with their position and raw value."""
    return (
        records.where(F.col("reason").isNotNull())
        .select(
            F.lit(source).alias("source"),
            F.col(record_id_col).alias("record_id"),
            position.alias("position"),
            "reason",
            raw_value.alias("raw"),
        )
        .distinct()
    )

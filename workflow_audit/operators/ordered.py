"""Skew-resistant window operations over the ordered rows of a group.

A regular window sends all rows of a key to one task, which creates a straggler for a monorepo or a frequently checked
pull request. Here the rows are range-partitioned evenly by the key and order columns. Each partition is aggregated
locally, and only one summary row per partition is propagated to its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.session import checkpoint

_PARTITION_ID = "_slice"


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` over a group's preceding or following rows, excluding the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    looks_ahead: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Sort descending for following rows: a frame ending at UNBOUNDED FOLLOWING would be recomputed for every row.
        window = Window.partitionBy(*partition_by).orderBy(
            *map(F.desc if self.looks_ahead else F.asc, order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, left: Column, right: Column) -> Column:
        if self.aggregate is F.sum:
            return F.zeroifnull(left) + F.zeroifnull(right)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)


def agg_preceding(
    aggregate: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Aggregate over preceding rows. ``F.max`` of a struct that starts with the order columns emulates ``lag``."""
    return RunningAggregate(aggregate, value, looks_ahead=False)


def agg_following(
    aggregate: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Aggregate over following rows. ``F.min`` of a struct that starts with the order columns emulates ``lead``."""
    return RunningAggregate(aggregate, value, looks_ahead=True)


def count_preceding() -> RunningAggregate:
    return agg_preceding(F.sum, F.lit(1))


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. The key must not be null, and the order must have no ties within a key."""
    # Checkpoint because the data is read twice, and both reads must see the same partition boundaries.
    partitioned = checkpoint(_range_partition(rows, key, order)).rows
    local_key = [_PARTITION_ID, *key]

    partition_totals = partitioned.groupBy(*local_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_cols = {
        f"_{name}": agg.over(F.col(name), key, [_PARTITION_ID])
        for name, agg in aggregates.items()
    }
    # Only a partition's first and last key can span partitions, so this broadcasts at most two rows per partition.
    carryover = F.broadcast(
        partition_totals.withColumns(carry_cols)
        .drop(*aggregates)
        .dropna("all", subset=list(carry_cols))
    )

    combined_cols = {
        name: agg.combine(F.col(f"_{name}"), agg.over(agg.value, local_key, order))
        for name, agg in aggregates.items()
    }
    return (
        partitioned.join(carryover, local_key, "left")
        .withColumns(combined_cols)
        .select(*rows.columns, *aggregates)
    )


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers per key, or across all rows if the key is empty."""
    return with_running_aggregates(
        rows, key, order, **{name: count_preceding()}
    ).withColumn(name, F.col(name) + start)


def concat_text_in_parts(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    part_bytes: int,
    **separators: str,
) -> DataFrame:
    """Concatenate each named column's non-null values in order, into one row per key and ``part``, with ``part_count``.

    Rows are assigned to parts by their byte offset within the key, so no part exceeds ``part_bytes`` by more than one
    row and no task holds all of a large key. Keys that fit in a single part skip the running sum.
    """

    def offset_to_part(byte_offset: Column) -> Column:
        return (F.floor(byte_offset / part_bytes) + 1).cast("int")

    byte_lengths = (
        F.zeroifnull(F.octet_length(name) + len(separator.encode()))
        for name, separator in separators.items()
    )
    # Cap each row's size at part_bytes so that part numbers have no gaps.
    sized_rows = checkpoint(
        rows.withColumn("_bytes", F.least(sum(byte_lengths), F.lit(part_bytes)))
    ).rows
    last_part = offset_to_part(F.sum("_bytes") - F.max_by("_bytes", F.struct(*order)))
    multipart_keys = checkpoint(
        sized_rows.groupBy(*key)
        .agg(last_part.alias("part_count"))
        .where("part_count > 1")
    )
    assigned_rows = sized_rows.withColumns({"part": F.lit(1), "part_count": F.lit(1)})
    if multipart_keys.row_count:
        with_offsets = with_running_aggregates(
            sized_rows.join(multipart_keys.rows, list(key)),
            key,
            order,
            _ahead=agg_preceding(F.sum, F.col("_bytes")),
        )
        multipart_rows = with_offsets.withColumn(
            "part", offset_to_part(F.col("_ahead"))
        ).drop("_ahead")
        assigned_rows = assigned_rows.join(
            multipart_keys.rows, list(key), "anti"
        ).unionByName(multipart_rows)
    concat_exprs = (
        concat_in_order(name, separator, order)
        for name, separator in separators.items()
    )
    return assigned_rows.groupBy(*key, "part", "part_count").agg(*concat_exprs)


def concat_in_order(name: str, separator: str, order: Sequence[str]) -> Column:
    """Return an aggregate that concatenates a column's non-null values in order, or is null if there are none."""
    sorted_values = F.sort_array(
        F.collect_list(F.when(F.col(name).isNotNull(), F.struct(*order, name)))
    )
    return F.when(
        F.count(name) > 0, F.array_join(sorted_values[name], separator)
    ).alias(name)


def _range_partition(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*key, *order).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )

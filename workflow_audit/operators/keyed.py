"""Keyed DataFrame operations that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def latest_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key. Uses an aggregate rather than a window to reduce each key before the shuffle."""
    non_key_struct = F.struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(F.max_by(non_key_struct, F.struct(*order_by)).alias("last"))
        .select(*key, "last.*")
    )


def earliest_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row per key."""
    non_key_struct = F.struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(F.min_by(non_key_struct, F.struct(*order_by)).alias("first"))
        .select(*key, "first.*")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with a potentially skewed join key to an aggregate over that key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise splits the skewed
    partitions. Splitting only applies when both sides come directly from a shuffle, so the aggregate is rebalanced to
    discard its existing partitioning.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_unique(rows: DataFrame, key: Sequence[str], name: str) -> None:
    duplicate = rows.groupBy(*key).count().where("count > 1").head()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{name} must be unique by {', '.join(key)}, but holds {duplicate.asDict()}"
        )


def classify_upsert(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Classify each key by the effect of upserting the batch: inserted, kept (not in the batch), updated or unchanged.

    ``old`` holds the existing row's compared columns. Differences in the ``ignoring`` columns do not count as updates.
    """
    compared_struct = F.struct(
        *(name for name in existing.columns if name not in (*key, *ignoring))
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = existing.select(*key, compared_struct.alias("old")).join(
        batch.select(*key, compared_struct.alias("new")), list(key), "full"
    )
    return joined.select(*key, change_type.alias("change"), "old")

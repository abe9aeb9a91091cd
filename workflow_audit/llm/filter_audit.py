"""Audit how document filters interact by counting what each one removes in every possible filter order.

A single pass assigns each document a bitmask of the filters it fails, and later stages use only the counts per part and
mask. A document is removed by the first filter it fails. Permutations with a common prefix are adjacent when sorted, so
those that remove a mask at a given step form a few intervals of Lehmer ranks. As in a difference array, the mask's
counts are added at each interval's start and subtracted at its end; a running sum over ranks gives each order's totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.llm.documents import doc_order
from workflow_audit.operators.keyed import union_all
from workflow_audit.session import materialize

# The only filter that is not a row-level predicate: a document fails if one with a smaller ID has the same text.
DUPLICATE_TEXT_FILTER = "repeats a text"

# Limits the size of the two broadcast tables: seven filters give 5,040 permutations and under 80,000 interval bounds.
MAX_FILTERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CELL_KEY = ["part", "step", "rank"]


def has_fewer_words(min_words: int) -> Column:
    return F.size(_extract_words()) < min_words


def has_few_distinct_words(percent: int) -> Column:
    """Check whether less than ``percent`` percent of the words are distinct (case-sensitive)."""
    return 100 * F.size(F.array_distinct(_extract_words())).cast(
        "long"
    ) < percent * F.size(_extract_words()).cast("long")


def has_many_capitals(percent: int) -> Column:
    """Check whether more than ``percent`` percent of the characters are uppercase A-Z."""
    uppercase_count = F.length(F.regexp_replace(_text_or_empty(), "[^A-Z]+", ""))
    return 100 * uppercase_count.cast("long") > percent * F.length(
        _text_or_empty()
    ).cast("long")


def contains_any_char(characters: str) -> Column:
    return _text_or_empty().rlike(
        "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"
    )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | str],
    part: Column,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including rows with zero counts.

    The counts are ``kept`` (remaining after the step), ``removed`` (dropped by it), ``redundant`` (failing its filter
    but dropped earlier) and ``unique_fails`` (failing only its filter). ``<label>_lost`` counts removed documents with
    each label. ``shapley`` is the filter's total removals over all orders: its Shapley value times the number of orders.

    Each row counts as a document, and texts are never truncated. A null text or part is treated as an empty string, and
    a null predicate passes. Among rows with the same text, across all parts, exactly one with the smallest ID passes
    ``DUPLICATE_TEXT_FILTER``; null IDs sort last. Empty input produces empty output.

    Args:
        filters: Maps one-letter names to a predicate that is true for failing rows, or to ``DUPLICATE_TEXT_FILTER``.
        labels: ``doc_id`` and boolean label columns. A document has a label if it is true in any of its label rows.
    """
    return audit_filter_orders(
        count_failures(docs, filters, part, labels), sorted(filters)
    )


def count_failures(
    docs: DataFrame,
    filters: Mapping[str, Column | str],
    part: Column,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Count all ``documents``, and those with each label as ``<label>_lost``, per ``part`` and ``mask``.

    Bit 0 of the mask is the filter whose name sorts first. Texts are not shuffled, and every step uses map-side partial
    aggregation, so neither a large part nor a heavily duplicated text causes skew.
    """
    _validate_filter_names(list(filters))
    filters_by_bit = {
        1 << index: filters[name] for index, name in enumerate(sorted(filters))
    }
    duplicate_bits = sum(
        bit
        for bit, predicate in filters_by_bit.items()
        if predicate is DUPLICATE_TEXT_FILTER
    )
    predicate_bits = (
        predicate.eqNullSafe(True).cast("int") * bit
        for bit, predicate in filters_by_bit.items()
        if not bit & duplicate_bits
    )
    masks_df = docs.select(
        F.col("doc_id").isNotNull().alias("has_id"),
        doc_order(),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(predicate_bits, F.lit(duplicate_bits)).alias("mask"),
        F.unhex(F.sha2(_text_or_empty(), 256)).alias("digest"),
        F.lit(1).alias("documents"),
    )
    count_columns = ["documents"]
    if labels is not None:
        label_aggs = {
            f"{name}_lost": F.max(labels[name].cast("int"))
            for name in labels.drop("doc_id").columns
        }
        grouped_labels = labels.where(F.isnotnull("doc_id")).groupBy(
            doc_order(), F.lit(True).alias("has_id")
        )
        doc_labels_df = grouped_labels.agg(
            *(expr.alias(name) for name, expr in label_aggs.items())
        )
        masks_df, count_columns = masks_df.join(
            doc_labels_df, ["doc_order", "has_id"], "left"
        ).fillna(0, list(label_aggs)), [*count_columns, *label_aggs]

    if duplicate_bits:
        # All rows start out flagged as duplicates. Move each text's first occurrence to the mask without those bits.
        masks_df = materialize(masks_df)
        first_occurrence = F.min(
            F.struct("doc_order", "part", "mask", *count_columns)
        ).alias("first")
        corrections_df = (
            masks_df.groupBy("digest")
            .agg(first_occurrence)
            .select("first.*", F.explode(F.lit([-1, 1])).alias("sign"))
        )
        correction_exprs = {name: F.col(name) * F.col("sign") for name in count_columns}
        correction_exprs["mask"] = F.col("mask") - F.when(
            F.col("sign") > 0, duplicate_bits
        ).otherwise(0)
        masks_df = union_all([masks_df, corrections_df.withColumns(correction_exprs)])
    return (
        masks_df.groupBy("part", "mask")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where("documents > 0")
    )


def audit_filter_orders(counts_df: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Compute the ``audit_filters`` result from ``count_failures`` output. ``filter_names`` must be in bit order."""
    _validate_filter_names(filter_names)
    counts_df, spark = materialize(counts_df), counts_df.sparkSession
    label_columns = [name for name in counts_df.columns if name.endswith("_lost")]
    metric_sources = {"removed": "documents"} | {name: name for name in label_columns}

    def create_broadcast_df(rows: Iterator[tuple], *columns: str) -> DataFrame:
        return F.broadcast(
            spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
        )

    bounds_df = counts_df.join(
        create_broadcast_df(
            _iter_interval_bounds(len(filter_names)), "mask", "step", "rank", "sign"
        ),
        "mask",
    )
    deltas_df = bounds_df.select(
        *_CELL_KEY,
        *(
            (F.col(source) * F.col("sign")).alias(name)
            for name, source in metric_sources.items()
        ),
    )
    net_deltas_df = deltas_df.groupBy(*_CELL_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_sources)
    )
    cells_df = _aggregate_per_filter(counts_df, len(filter_names)).join(
        create_broadcast_df(
            _iter_permutation_steps(filter_names), "bit", "step", "rank", "filter_order"
        ),
        "bit",
    )

    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    # Each part has the same few thousand rows regardless of its document count, so the windows can share one shuffle.
    totals_df = cells_df.join(net_deltas_df, _CELL_KEY, "left").repartition("part")
    totals_df = totals_df.withColumns(
        {name: F.sum(F.zeroifnull(name)).over(rank_window) for name in metric_sources}
    )
    return totals_df.select(
        "part",
        "filter_order",
        F.col("step").cast("int"),
        (F.col("total") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *label_columns,
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def _aggregate_per_filter(counts_df: DataFrame, filter_count: int) -> DataFrame:
    """Compute the order-independent counts per part and filter: total documents, failures and unique failures."""
    mask, bit = F.col("mask"), F.col("bit")
    conditions = {
        "total": F.lit(True),
        "fails": mask.bitwiseAND(bit) > 0,
        "unique_fails": mask == bit,
    }
    agg_exprs = (
        F.sum(F.col("documents") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    )
    filter_bits = F.explode(F.lit([1 << index for index in range(filter_count)]))
    return (
        counts_df.withColumn("bit", filter_bits).groupBy("part", "bit").agg(*agg_exprs)
    )


def _iter_interval_bounds(filter_count: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (mask, step, rank, sign) at the start (1) and exclusive end (-1) of each rank interval removing a mask."""

    def iter_mask_bounds(
        mask: int, remaining_filters: list[int], step: int, rank: int
    ) -> Iterator[tuple[int, int, int, int]]:
        for digit, filter_index in enumerate(remaining_filters):
            width = factorial(len(remaining_filters) - 1)
            start = rank + digit * width
            if mask >> filter_index & 1:
                yield from ((mask, step, start, 1), (mask, step, start + width, -1))
            else:
                yield from iter_mask_bounds(
                    mask,
                    remaining_filters[:digit] + remaining_filters[digit + 1 :],
                    step + 1,
                    start,
                )

    for mask in range(1, 2**filter_count):
        yield from iter_mask_bounds(mask, list(range(filter_count)), 1, 0)


def _iter_permutation_steps(
    filter_names: Sequence[str],
) -> Iterator[tuple[int, int, int, str]]:
    for rank, permutation in enumerate(permutations(range(len(filter_names)))):
        for step, filter_index in enumerate(permutation, 1):
            yield 1 << filter_index, step, rank, "".join(
                filter_names[i] for i in permutation
            )


def _validate_filter_names(names: Sequence[str]) -> None:
    if not 1 <= len(names) <= MAX_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with one-letter names, not {list(names)}."
        )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _extract_words() -> Column:
    return F.regexp_extract_all(_text_or_empty(), F.lit(_WORD_PATTERN), 0)

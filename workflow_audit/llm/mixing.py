"""Mix sources to target weights by sampling whole documents, with word-level precision.

Each source's target is met by repeating all its documents for as many full epochs as fit, then sampling a subset for
the remainder. The subset is planned on document counts by exact length (``knapsack``), and a seeded hash selects the
documents of each length. A source of ``n`` words has fewer than ``sqrt(2 n)`` distinct lengths, so planning even the
largest source is a small task. Documents of the same length are ranked in evenly sized slices, regardless of how many
there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.documents import doc_order, row_hash
from workflow_audit.llm.knapsack import MAX_RESERVE, allocate_budget
from workflow_audit.llm.workers import prepare_workers
from workflow_audit.operators import ordered
from workflow_audit.session import materialize, workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_KEY = ["doc_order", "row_hash"]
_STRATUM_KEY = ["source_key", "size"]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights to sources in rank order, cycling through the list."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_reserve: float = MAX_RESERVE,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per input row.

    Sizes are counts of words separated by ASCII whitespace, with no limit on text length. The overall target,
    ``budget`` times the total word count, is split across sources by weight. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the other sources. A document is sampled
    ``copies`` times and contributes ``taken`` words.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and is never sampled.
    Every row counts as a separate document regardless of its id, so duplicate rows may get different numbers of
    copies. Documents of equal length are selected by a hash of the seed and the row, so the result is deterministic
    regardless of partitioning. Empty input gives an empty result.

    Args:
        weight: An expression over a source's ``source``, ``source_size`` and ``rank`` (zero-based, in code point
            order, nulls last). A null or negative weight is treated as 0.
        max_reserve: The number of words of a target that the knapsack solver may reallocate to find an exact fit. With
            ``math.inf`` the fit is always optimal, but an unreachable target uses memory proportional to its size.
    """
    plan = _build_sampling_plan(docs, weight, budget, max_epochs, seed, max_reserve)
    rows = plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    copies = F.col("epochs") + (F.col("repeat") <= F.col("picked")).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_reserve: float = MAX_RESERVE,
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` samples it. The texts are shuffled once."""
    copies = (F.col("epochs") * F.col("repeats") + F.col("picked")).alias("copies")
    copy_counts = (
        _build_sampling_plan(docs, weight, budget, max_epochs, seed, max_reserve)
        .select(*_ROW_KEY, copies)
        .where("copies > 0")
    )
    rows = _add_row_keys(docs).dropDuplicates(_ROW_KEY).join(copy_counts, _ROW_KEY)
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def _add_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(doc_order(), F.struct("*").alias("doc")).withColumn(
        "row_hash", row_hash(docs, F.col("doc"))
    )


def _build_sampling_plan(
    docs: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    seed: int,
    max_reserve: float,
) -> DataFrame:
    """Return each distinct row with its ``repeats``, its source's full ``epochs``, and the extra copies ``picked``."""
    prepare_workers(docs.sparkSession)
    source = F.col("doc.source").cast("string")
    # A non-null join key that preserves the sort order of the sources, with nulls last.
    source_key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias(
        "source_key"
    )
    size = (
        F.zeroifnull(F.regexp_count("doc.text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_sizes = _add_row_keys(docs).select(
        *_ROW_KEY, "doc.doc_id", source.alias("source"), source_key, size
    )

    with workspace(docs.sparkSession, "mixing") as persist:
        distinct_rows = persist(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
        )
        strata = persist(
            distinct_rows.groupBy("source", *_STRATUM_KEY).agg(
                F.sum("repeats").alias("count")
            )
        )
        source_sizes = strata.groupBy("source", "source_key").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        ranked_sources = ordered.with_row_number(
            source_sizes, [], ["source_key"], "rank", start=0
        )
        sources = persist(
            ranked_sources.withColumn(
                "weight", F.greatest(weight.cast("double"), F.lit(0.0))
            )
        )
        targets = sources.select(
            "source_key",
            "source_size",
            _compute_target_size(sources, budget, max_epochs).alias("target"),
        )
        quotas = persist(
            _compute_quotas(strata.join(targets, "source_key"), seed, max_reserve)
        )

        hashed_rows = distinct_rows.withColumn(
            "draw", F.xxhash64(F.lit(seed), "row_hash")
        )
        ranked_rows = ordered.with_running_aggregates(
            hashed_rows,
            _STRATUM_KEY,
            ["draw", *_ROW_KEY],
            ahead=ordered.agg_preceding(F.sum, F.col("repeats")),
        )
        extra_copies = F.least(
            F.greatest(F.col("quota") - F.col("ahead"), F.lit(0)), "repeats"
        )
        plan = (
            ranked_rows.join(quotas, _STRATUM_KEY, "left")
            .join(targets, "source_key")
            .fillna(0, ["epochs", "quota"])
        )
        return materialize(
            plan.withColumn("picked", extra_copies).drop(
                "draw", "ahead", "quota", "source_key"
            )
        )


def _compute_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).head()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return F.least(cap, level * weight)
        level = next_level


def _compute_quotas(strata: DataFrame, seed: int, max_reserve: float) -> DataFrame:
    """Return the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length."""

    def allocate_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        epochs, remainder = divmod(
            source["target"][0].as_py(), source["source_size"][0].as_py()
        )
        quota = allocate_budget(
            source["size"].to_numpy(),
            source["count"].to_numpy(),
            remainder,
            seed,
            max_reserve,
        )
        return pa.table(
            {name: source[name] for name in _STRATUM_KEY}
            | {"epochs": [int(epochs)] * len(quota), "quota": quota}
        )

    schema = "source_key STRING, size LONG, epochs LONG, quota LONG"
    return (
        strata.where("size > 0")
        .groupBy("source_key")
        .applyInArrow(allocate_source_quotas, schema)
    )

"""Upgrade campaign planning: prioritize actions for review and find those that often need upgrading together."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY, REPO_COL
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.session import materialize, save

# Files with more distinct actions than this are considered wide. Also used as the tile size when counting pairs.
WIDE_FILE_THRESHOLD = 64
_PAIR_KEY = ["action_a", "action_b"]


def greedy_set_cover(usages: DataFrame, max_picks: int = 10) -> DataFrame:
    """Select up to ``max_picks`` actions to upgrade, each covering the most repositories not yet covered."""
    repo_actions = materialize(usages.select(REPO_COL, "action_name").distinct())
    action = F.col("action_name")
    marginal_gains: dict[str, int] = {}
    while len(marginal_gains) < max_picks:
        uncovered = repo_actions.join(
            repo_actions.where(action.isin(*marginal_gains)).select(REPO_COL),
            REPO_COL,
            "anti",
        )
        best = uncovered.groupBy(action).count().orderBy(F.desc("count"), action).head()
        if best is None:
            break
        marginal_gains[best["action_name"]] = best["count"]

    pick_number = F.array_position(
        F.lit(list(marginal_gains)).cast("array<string>"), action
    ).cast("int")

    def lookup_by_pick(values: Iterable[int]) -> Column:
        return F.element_at(F.lit(list(values)).cast("array<bigint>"), pick_number)

    selected = (
        repo_actions.where(action.isin(*marginal_gains))
        .groupBy(action)
        .agg(F.count("*").alias("action_repos"))
    )
    return selected.select(
        pick_number.alias("pick_number"),
        action,
        lookup_by_pick(marginal_gains.values()).alias("new_repos"),
        lookup_by_pick(accumulate(marginal_gains.values())).alias("covered_repos"),
        "action_repos",
    ).orderBy("pick_number")


def co_usage(
    usages: DataFrame, min_shared: int = 5, wide_file: int = WIDE_FILE_THRESHOLD
) -> DataFrame:
    """Return the action pairs that co-occur in at least ``min_shared`` files, with exact counts and lift.

    Uses an overlap join with prefix filtering to avoid exploding a generated workflow with thousands of actions into
    all of its pairs. For each action, its ``min_shared - 1`` widest wide files are deferred. A qualifying pair still
    becomes a candidate through its narrowest shared file, which cannot be deferred for either action. The few deferred
    files are then checked for the candidate pairs only.
    """
    baskets = save(
        usages.where(F.isnotnull("action_name"))
        .groupBy(F.struct(*FILE_KEY).alias("file"))
        .agg(F.sort_array(F.collect_set("action_name")).alias("actions"))
    )
    width = F.size("actions")
    file_actions = baskets.rows.select(
        "file", width.alias("width"), F.explode("actions").alias("action")
    )
    wide_file_actions = materialize(file_actions.where(F.col("width") > wide_file))

    # Spark applies the rank limit before the shuffle, so a window partition never holds all of a popular action's files.
    width_rank = F.row_number().over(
        Window.partitionBy("action").orderBy(F.desc("width"), "file")
    )
    deferred = materialize(
        wide_file_actions.withColumn("place", width_rank).where(
            F.col("place") < min_shared
        )
    )
    pruned = wide_file_actions.join(deferred, ["file", "action"], "anti").groupBy(
        "file"
    )
    pruned = pruned.agg(F.sort_array(F.collect_list("action")).alias("actions"))
    candidates = _count_pairs(
        union_all([baskets.rows.where(width <= wide_file), pruned]), wide_file
    )
    pairs = _add_deferred_file_counts(
        candidates, deferred, wide_file_actions, min_shared
    )

    file_counts = file_actions.groupBy("action").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, file_counts.toDF(f"action_{side}", f"files_{side}"), f"action_{side}"
        )
    lift = (
        F.col("shared_files")
        * float(baskets.row_count)
        / (F.col("files_a").cast("double") * F.col("files_b"))
    )
    return pairs.select(
        *_PAIR_KEY, "shared_files", "files_a", "files_b", lift.alias("lift")
    )


def _count_pairs(baskets: DataFrame, tile_size: int) -> DataFrame:
    """Count action pairs in bounded-size tiles, rebalanced across tasks.

    Files with identical action sets are grouped, so each set is expanded once and weighted by its file count.
    """

    def slice_actions(start_col: str) -> Column:
        return F.slice("actions", F.col(start_col), tile_size)

    def explode_tile_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("actions"), F.lit(tile_size)))

    tiles = (
        baskets.where(F.size("actions") > 1)
        .groupBy("actions")
        .count()
        .withColumn("row", explode_tile_starts(F.lit(1)))
        .withColumn("column", explode_tile_starts(F.col("row")))
        .select(
            "count",
            slice_actions("row").alias("left"),
            slice_actions("column").alias("right"),
        )
        .hint("rebalance")
    )
    return (
        tiles.withColumn("action_a", F.explode("left"))
        .withColumn("action_b", F.explode("right"))
        .where(F.col("action_a") < F.col("action_b"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("met"))
    )


def _add_deferred_file_counts(
    candidates: DataFrame,
    deferred: DataFrame,
    wide_file_actions: DataFrame,
    min_shared: int,
) -> DataFrame:
    deferred_by_action = deferred.groupBy("action").agg(F.collect_list("file"))
    for side in "ab":
        candidates = lookup_join(
            candidates,
            deferred_by_action.toDF(f"action_{side}", f"aside_{side}"),
            f"action_{side}",
        )
    deferred_files = F.coalesce(
        F.array_union("aside_a", "aside_b"), "aside_a", "aside_b"
    )
    viable_pairs = candidates.where(
        F.col("met") + F.zeroifnull(F.array_size(deferred_files)) >= min_shared
    )

    pair_files = viable_pairs.select(
        *_PAIR_KEY, "met", F.explode_outer(deferred_files).alias("file")
    )
    for side in "ab":
        membership = wide_file_actions.select(
            "file",
            F.col("action").alias(f"action_{side}"),
            F.lit(True).alias(f"holds_{side}"),
        )
        pair_files = pair_files.join(membership, ["file", f"action_{side}"], "left")
    shared_count = F.max("met") + F.count_if(F.col("holds_a") & F.col("holds_b"))
    return (
        pair_files.groupBy(*_PAIR_KEY)
        .agg(shared_count.alias("shared_files"))
        .where(F.col("shared_files") >= min_shared)
    )

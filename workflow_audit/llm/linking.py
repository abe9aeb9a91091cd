"""Compare all sets that share a key and cluster the similar ones, without materializing candidate pairs.

Sets that are likely to be similar share an ``anchor`` and form a group. Each group is split into blocks of bounded
load. A tile is a pair of blocks, and a set is routed only to the tiles of groups that contain one of its keys, so two
sets with a common key are compared in exactly one tile. A tile returns one row per linked set: its root and the total
weight of its neighbours.

A group of ``b`` blocks produces ``b * b / 2`` tiles. When link counts are not needed, large groups are first compared
with one representative member, their hub. Sets that link to the hub already form one cluster, so they are marked as
resolved (``settled``) and only compared with the remaining sets. If the remainder is also large, it gets its own hub
and the process repeats.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.workers import prepare_workers
from workflow_audit.operators.graph import connected_components
from workflow_audit.operators.keyed import lookup_join, union_all

# Approximate number of shingles per block. A fixed overhead per set limits a block to about a thousand sets.
BLOCK_LOAD = 2**18
_LOAD_PER_SET = 256
# Hub rounds continue while the previous round resolved at least this fraction of the unresolved sets.
_MIN_PROGRESS = 0.1

_ROUTING_COLUMNS = ["keys", "anchor", "salt", "typicality"]
_IS_UNRESOLVED = "blocks > 1 AND NOT group.settled"

Columns = dict[str, np.ndarray | Ragged]
CompareFn = Callable[[Columns, np.ndarray, np.ndarray], np.ndarray]
PersistFn = Callable[[DataFrame], DataFrame]


def cluster_similar_sets(
    sets: DataFrame, compare: CompareFn, persist: PersistFn, count_links: bool = False
) -> DataFrame:
    """Return each linked set's ``id``, ``component`` (the smallest id in its cluster) and, if requested, ``links``.

    Args:
        sets: A persisted DataFrame with ``id``, ``keys``, ``anchor``, ``size`` in shingles, ``weight`` (the weight of
            a link to the set), ``salt`` (a content hash), ``typicality`` (the set with the highest becomes the hub),
            and any columns that ``compare`` reads.
        compare: Takes those columns and two arrays of row indices, and returns a boolean matrix of the similar pairs.
        persist: Persists an intermediate DataFrame.
    """
    routes = sets.select("id", "size", *_ROUTING_COLUMNS)
    assignments = _assign_blocks(
        routes.withColumn("group", _group_struct("anchor", settled=False)), persist
    )
    link_dfs = []
    prev_unresolved_count = math.inf
    while not count_links and 0 < (
        unresolved_count := assignments.where(_IS_UNRESOLVED).count()
    ) <= prev_unresolved_count * (1 - _MIN_PROGRESS):
        link_dfs.append(
            persist(
                _compare_tiles(
                    (
                        _build_next_hub_tiles(assignments)
                        if link_dfs
                        else _build_hub_tiles(assignments)
                    ),
                    sets,
                    compare,
                )
            )
        )
        resolved = (
            _merge_into_resolved_groups(link_dfs[-1], assignments)
            if link_dfs[1:]
            else link_dfs[0]
        )
        resolved = resolved.groupBy("id").agg(F.min("root").alias("component"))
        group = F.when(
            F.isnull("component"), _group_struct("anchor", settled=False)
        ).otherwise(_group_struct("component", True))
        assignments = _assign_blocks(
            persist(routes.join(resolved, "id", "left").withColumn("group", group)),
            persist,
        )
        prev_unresolved_count = unresolved_count
    link_dfs.append(
        persist(_compare_tiles(_build_block_tiles(assignments), sets, compare))
    )

    components = _compute_components(union_all(link_dfs), persist)
    if not count_links:
        return components
    return components.join(
        link_dfs[0].groupBy("id").agg(F.sum("links").alias("links")), "id"
    )


def _merge_into_resolved_groups(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``id`` and ``root`` for all resolved sets, merging a new hub's sets into a resolved group it links to.

    A resolved group only needs to be contained in one component. Groups that are not merged here are still compared in
    the block tiles.
    """
    already_resolved = assignments.where("group.settled").select(
        "id", F.col("group.name").alias("root")
    )
    merge_targets = (
        links.join(already_resolved.toDF("id", "name"), "id")
        .groupBy("root")
        .agg(F.min("name").alias("name"))
    )
    return already_resolved.unionByName(
        lookup_join(links, merge_targets, "root").select(
            "id", F.coalesce("name", "root").alias("root")
        )
    )


def _compute_components(links: DataFrame, persist: PersistFn) -> DataFrame:
    """Label each linked set with its connected component.

    Tiles return star graphs, so each set is first mapped to its smallest root and the search runs only on the much
    smaller graph of roots.
    """
    min_roots = persist(links.groupBy("id").agg(F.min("root").alias("node")))
    root_edges = links.join(min_roots, "id").select(
        F.col("node").alias("source"), F.col("root").alias("target")
    )
    labelled = min_roots.join(persist(connected_components(root_edges)), "node", "left")
    labels = labelled.select("id", F.coalesce("component", "node").alias("label"))
    # Drop singletons: a hub is also compared with itself, which does not count as a link.
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components.where("size > 1"), "label", "inner").select(
        "id", "component"
    )


def _group_struct(name: str, settled: bool) -> Column:
    return F.struct(F.col(name).alias("name"), F.lit(settled).alias("settled"))


def _max_by_typicality(name: str) -> Column:
    return F.max_by(name, F.struct("typicality", "salt"))


def _assign_blocks(routes: DataFrame, persist: PersistFn) -> DataFrame:
    block_count = F.least(
        F.ceil(F.sum(F.col("size") + _LOAD_PER_SET) / BLOCK_LOAD), F.count("*")
    )
    hub = _max_by_typicality("id")
    large_groups = persist(
        routes.groupBy("group")
        .agg(block_count.alias("blocks"), hub.alias("hub"))
        .where("blocks > 1")
    )
    return (
        routes.join(large_groups, "group", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod("salt", "blocks"))
    )


def _build_hub_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each group, even a small one, with the hub of the largest unresolved group sharing a key with its representative."""
    postings = assignments.where(_IS_UNRESOLVED).withColumn("key", F.explode("keys"))
    largest_by_key = postings.groupBy("key").agg(
        F.max(F.struct("blocks", "anchor", "hub")).alias("largest")
    )
    representatives = assignments.groupBy("group").agg(
        _max_by_typicality("keys").alias("keys")
    )
    candidate_hubs = lookup_join(
        representatives.select("group", F.explode("keys").alias("key")),
        largest_by_key,
        "key",
        "inner",
    )
    hubs = candidate_hubs.groupBy("group").agg(F.max("largest")["hub"].alias("hub"))
    return _assign_tile_sides(
        lookup_join(assignments.drop("hub"), hubs, "group", "inner")
    )


def _build_next_hub_tiles(assignments: DataFrame) -> DataFrame:
    """Pair all sets of an unresolved anchor, including resolved ones, with its new hub, without rereading the keys."""
    hubs = assignments.where(_IS_UNRESOLVED).select("anchor", "hub").distinct()
    return _assign_tile_sides(
        lookup_join(assignments.drop("hub"), hubs, "anchor", "inner")
    )


def _assign_tile_sides(members: DataFrame) -> DataFrame:
    """Emit the hub (left) and member (right) rows of each tile in one pass. A union would compute ``members`` twice."""
    sides = F.expr(
        "stack(2, hub, true, false, id, false, true) AS (id, is_left, is_right)"
    )
    return members.select(
        F.struct("hub", "group", "block").alias("tile"), sides
    ).distinct()


def _build_block_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each set with every block of the groups in which another set shares one of its keys."""
    postings = assignments.select(
        "id", "group", "block", "blocks", F.explode("keys").alias("key")
    )
    groups_by_key = postings.groupBy(
        "key", F.col("group").alias("other"), F.col("blocks").alias("other_blocks")
    ).count()
    candidate_blocks = (
        lookup_join(postings, groups_by_key, "key", "inner")
        .where(
            (F.col("other") != F.col("group"))
            | ((F.col("count") > 1) & ~F.col("group.settled"))
        )
        .select("id", "group", "block", "other", "other_blocks")
        .distinct()
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
    )
    own_block = F.struct("group", "block")
    other_block = F.struct(
        F.col("other").alias("group"), F.col("other_block").alias("block")
    )
    tile = F.struct(
        F.least(own_block, other_block).alias("left"),
        F.greatest(own_block, other_block).alias("right"),
    )
    return candidate_blocks.select(
        tile.alias("tile"),
        "id",
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
    )


def _compare_tiles(
    tile_members: DataFrame, sets: DataFrame, compare: CompareFn
) -> DataFrame:
    """Compare the sets within each tile and return their links.

    Most tiles hold only two or three sets, so they are sent to Python in sorted batches instead of one call per tile.
    """
    prepare_workers(sets.sparkSession)
    tiled_sets = tile_members.withColumn("tile", F.col("tile").cast("string")).join(
        sets.drop(*_ROUTING_COLUMNS), "id"
    )
    sorted_sets = tiled_sets.repartition("tile").sortWithinPartitions("tile")
    return sorted_sets.mapInArrow(
        partial(_link_batches, compare), "id LONG, root LONG, links LONG"
    )


def _link_batches(
    compare: CompareFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_tile_start = pc.index(table["tile"], table["tile"][-1]).as_py()
        if last_tile_start:
            yield _link_tiles(compare, table[:last_tile_start])
        pending_batches = table[last_tile_start:].to_batches()
    if pending_batches:
        yield _link_tiles(compare, pa.Table.from_batches(pending_batches))


def _link_tiles(compare: CompareFn, tiles: pa.Table) -> pa.RecordBatch:
    sets = {
        name: (
            Ragged.from_arrow(column)
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for name, column in zip(tiles.column_names, tiles.columns)
        if name != "tile"
    }
    roots = np.full(len(tiles), -1)
    links = np.zeros(len(tiles), np.int64)
    for start, end in pairwise(
        [0, *pc.run_end_encode(tiles["tile"].combine_chunks()).run_ends.to_pylist()]
    ):
        left, right = (
            np.flatnonzero(sets[side][start:end]) for side in ("is_left", "is_right")
        )
        if len(left) and len(right):
            adjacency = np.zeros((end - start, end - start), bool)
            adjacency[left[:, None], right] = compare(sets, start + left, start + right)
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            tile_roots = _find_roots(adjacency, left)
            roots[start:end] = np.where(tile_roots < 0, tile_roots, start + tile_roots)
            links[start:end] = np.einsum("ij,j", adjacency, sets["weight"][start:end])
    linked_rows = np.flatnonzero(roots >= 0)
    return pa.record_batch(
        {
            "id": sets["id"][linked_rows],
            "root": sets["id"][roots[linked_rows]],
            "links": links[linked_rows],
        }
    )


def _find_roots(adjacency: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
    """Return the first start node that reaches each row by breadth-first search, or -1 for rows without links."""
    roots = np.full(len(adjacency), -1)
    for start_node in start_nodes:
        frontier = adjacency[start_node] & (roots < 0)
        while frontier.any():
            roots[frontier] = start_node
            frontier = adjacency[frontier].any(axis=0) & (roots < 0)
    return roots

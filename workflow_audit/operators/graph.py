"""Graph algorithms over edges given as ``source`` and ``target`` columns.

Every step is a join and an aggregation, so the edges of a high-degree node are never collected in one place. Each
iteration is written to shared storage, and only its metrics return to the driver to control the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.session import (
    checkpoint,
    materialize,
    save,
    repartition_by_row_count,
)

_EDGE_COLUMNS = ["source", "target"]
_PAIRS_PER_TASK = 250_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable ``source``/``target`` pair with its shortest path length as ``depth``. Supports cycles.

    The frontier (the pairs at the current maximum depth) is expanded until it is empty. A small frontier is joined to
    all known paths, which doubles the depth, so a long chain takes few iterations. A large frontier is joined to
    direct edges only, which keeps the join small.
    """
    direct_edges = new_paths = checkpoint(
        edges.select(*_EDGE_COLUMNS, F.lit(1).alias("depth")).distinct()
    )
    paths = new_paths.rows
    depth = 1
    frontier_size = new_paths.row_count
    while frontier_size:
        extensions, stride = (
            (paths, depth)
            if frontier_size <= direct_edges.row_count
            else (direct_edges.rows, 1)
        )
        frontier = new_paths.rows.where(F.col("depth") == depth).select(
            "source", F.col("target").alias("via")
        )
        extended = frontier.join(
            extensions.toDF("via", "target", "extra"), "via"
        ).withColumn("depth", depth + F.col("extra"))
        shortest = (
            union_all([paths, extended])
            .groupBy(*_EDGE_COLUMNS)
            .agg(F.min("depth").alias("depth"))
        )
        new_paths = checkpoint(
            shortest.where(F.col("depth") > depth),
            deepest=F.count_if(F.col("depth") == depth + stride),
        )
        paths = paths.unionByName(new_paths.rows)
        depth = depth + stride
        frontier_size = new_paths.metrics["deepest"]
    return paths


def reach(entry_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes reachable from each external ``source`` via an entry edge and then ``edges``, with ``depth``.

    Paths are computed once per node with an incoming edge, and only then joined to the far more numerous sources.
    The pairs are counted and repartitioned before aggregation to bound the number of rows per task.
    """
    first_hops = materialize(
        repartition_by_row_count(
            entry_edges.select(*_EDGE_COLUMNS),
            _EDGE_COLUMNS,
            entry_edges.count(),
            _PAIRS_PER_TASK,
        ).distinct()
    )
    target_nodes = (
        union_all([first_hops.select("target"), edges.select("target")])
        .distinct()
        .toDF("source")
    )
    internal_paths = shortest_paths(
        lookup_join(edges, target_nodes, "source", "inner")
    ).toDF("via", "target", "depth")
    transitive_paths = lookup_join(
        first_hops.toDF("source", "via"), internal_paths, "via", "inner"
    )
    paths = union_all([first_hops.withColumn("depth", F.lit(0)), transitive_paths])
    return (
        repartition_by_row_count(paths, _EDGE_COLUMNS, paths.count(), _PAIRS_PER_TASK)
        .groupBy(*_EDGE_COLUMNS)
        .agg((F.min("depth") + 1).alias("depth"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's smallest node and ``size``, ignoring edge direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is merged into the member of its
    neighbourhood with the lowest hash, and the process repeats on the contracted graph. Each iteration is expected to
    remove a constant fraction of the nodes, regardless of topology. The remaining edges are saved as tables, so fewer
    tasks read them as they shrink.
    """
    remaining_edges = save(_to_undirected(edges))
    contractions = []
    while remaining_edges.row_count:
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(contractions)), endpoint),
                F.col(endpoint).alias("node"),
            )
            for endpoint in _EDGE_COLUMNS
        ]
        neighbours = remaining_edges.rows.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
            F.least(*hashed_endpoints).alias("best"),
        )
        contractions.append(
            materialize(
                neighbours.groupBy("node").agg(F.min("best")["node"].alias("group"))
            )
        )
        contracted = remaining_edges.rows
        for endpoint in _EDGE_COLUMNS:
            contracted = (
                contracted.join(contractions[-1].toDF(endpoint, "group"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("group", endpoint)
            )
        remaining_edges = save(_to_undirected(contracted))

    labels = remaining_edges.rows.toDF("node", "label")
    for contraction in reversed(contractions):
        labelled = contraction.join(labels.toDF("group", "label"), "group", "left")
        labels = labelled.select("node", F.coalesce("label", "group").alias("label"))
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score``. Dangling nodes distribute theirs evenly.

    A score is a base score common to all nodes plus the damped inflow. Most nodes have no incoming edges and propagate
    only the base score, so their edge weights are summed once and the iterations join only the other nodes' edges.
    """
    edges = materialize(edges.select(*_EDGE_COLUMNS).distinct())
    source_weights = materialize(
        edges.groupBy("source").agg((1 / F.count("*")).alias("share"))
    )
    weighted_edges = edges.join(source_weights, "source")
    endpoints = union_all(
        [
            weighted_edges.select(F.col("target").alias("node"), "share"),
            source_weights.select("source").toDF("node"),
        ]
    )
    nodes = save(
        endpoints.groupBy("node").agg(
            F.count("share").alias("in_degree"), F.sum("share").alias("base_share")
        )
    )
    target_nodes = checkpoint(nodes.rows.where(F.col("in_degree") > 0)).rows
    internal_edges = materialize(
        weighted_edges.withColumnRenamed("source", "node").join(
            target_nodes, "node", "semi"
        )
    )

    node_count = max(nodes.row_count, 1)
    base_score = 1 / node_count
    inflows = target_nodes.select("node", F.lit(0.0).alias("inflow"))
    contribution_cols = [
        F.col("target").alias("node"),
        (damping * F.col("inflow") * F.col("share")).alias("inflow"),
    ]
    for _ in range(iterations):
        base_contributions = target_nodes.select(
            "node", (base_score * F.col("base_share")).alias("inflow")
        )
        contributions = base_contributions.unionByName(
            internal_edges.join(inflows, "node").select(*contribution_cols)
        )
        new_inflows = checkpoint(
            contributions.groupBy("node").agg(F.sum("inflow").alias("inflow")),
            total=F.sum("inflow"),
        )
        base_score = (1 - damping * (new_inflows.metrics["total"] or 0)) / node_count
        inflows = new_inflows.rows
    score = base_score + damping * F.zeroifnull("inflow")
    return nodes.rows.join(inflows, "node", "left").select(
        "node", "in_degree", score.alias("score")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("source") != F.col("target"))
    return without_self_loops.select(
        F.least(*_EDGE_COLUMNS).alias("source"),
        F.greatest(*_EDGE_COLUMNS).alias("target"),
    ).distinct()

"""Test the generic operators against pure-Python reference implementations on skewed and adversarial inputs."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_tuples
from tests.support.plain_reports import bfs_depths, build_adjacency, page_rank
from workflow_audit.operators import campaigns, graph, ordered

draw = Random(5)
GRAPHS = {
    "long chain": list(pairwise(range(70))),
    "cycles and a loop": [
        *pairwise([0, 1, 2, 3, 4, 0, 2]),
        (7, 7),
        (8, 9),
        (9, 8),
        (8, 9),
    ],
    "hub": [(node, 0) for node in range(1, 30)]
    + [(0, node) for node in range(30, 60)]
    + list(pairwise(range(59, 66))),
    "random": [(draw.randrange(60), draw.randrange(60)) for _ in range(75)],
}
EDGE_SCHEMA = "source INT, target INT"


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return rows sorted by key and position, most of which share one hot key."""
    keys = ["a"] * 3 + ["hot"] * 400 + ["x", "y", "y"] + ["z"] * 60
    rng = Random(1)
    return [
        (key, position, rng.choice([None, rng.randrange(1000)]))
        for position, key in enumerate(keys)
    ]


def test_running_aggregates_span_partitions(spark, skewed_rows):
    value = F.col("value")
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(skewed_rows[::-1], "key STRING, place INT, value INT"),
        ["key"],
        ["place"],
        count=ordered.count_preceding(),
        highest=ordered.agg_preceding(F.max, value),
        lowest=ordered.agg_following(F.min, value),
        rest=ordered.agg_following(F.sum, value),
    )

    def build_expected_row(key, position, row_value):
        preceding = [v for k, _, v in skewed_rows[:position] if k == key]
        following = [v for k, _, v in skewed_rows[position + 1 :] if k == key]
        non_null_preceding, non_null_following = (
            [v for v in frame if v is not None] for frame in (preceding, following)
        )
        extremes = max(non_null_preceding, default=None), min(
            non_null_following, default=None
        )
        return (
            key,
            position,
            row_value,
            len(preceding),
            *extremes,
            sum(non_null_following),
        )

    assert collect_sorted_tuples(result_df) == [
        build_expected_row(*row) for row in skewed_rows
    ]


@pytest.mark.parametrize("part_bytes", [2, 40, 10_000])
def test_concat_text_preserves_order_across_partitions_and_limits_part_size(
    spark, skewed_rows, part_bytes
):
    df = spark.createDataFrame(skewed_rows[::-1], "key STRING, place INT, text STRING")
    parts = collect_sorted_tuples(
        ordered.concat_text_in_parts(df, ["key"], ["place"], part_bytes, text=",")
    )

    for key in {key for key, _, _ in skewed_rows}:
        part_numbers, part_counts, texts = zip(
            *(row[1:] for row in parts if row[0] == key)
        )
        values = [
            str(value)
            for row_key, _, value in skewed_rows
            if row_key == key and value is not None
        ]
        assert ",".join(filter(None, texts)) == ",".join(values)
        assert list(part_numbers) == list(range(1, len(part_numbers) + 1)) and set(
            part_counts
        ) == {len(part_numbers)}
        assert all(len(text or "") < part_bytes + len("999,") for text in texts)


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_paths_match_reference_bfs(spark, shape):
    adjacency = build_adjacency(GRAPHS[shape])
    expected = [
        (source, *node_depth)
        for source in adjacency
        for node_depth in bfs_depths(adjacency[source], adjacency).items()
    ]
    assert collect_sorted_tuples(
        graph.shortest_paths(spark.createDataFrame(GRAPHS[shape], EDGE_SCHEMA))
    ) == sorted(expected)


def test_reach_bounds_pairs_per_task_with_many_sources(spark, monkeypatch):
    monkeypatch.setattr(graph, "_PAIRS_PER_TASK", 200, raising=False)
    edges_df = spark.createDataFrame([(0, 1), (1, 2), (2, 0)], EDGE_SCHEMA)
    first_hops_df = spark.range(4000).selectExpr(
        "int(10 + id % 2000) AS source", "0 AS target"
    )
    reachable = (
        graph.reach(first_hops_df, edges_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert sorted(row[:3] for row in reachable) == [
        (10 + n, node, node + 1) for n in range(2000) for node in range(3)
    ]
    assert max(Counter(row.task for row in reachable).values()) < 250


def test_connected_components_match_reference_bfs(spark):
    edges = [
        (a + 100 * index, b + 100 * index)
        for index, graph_edges in enumerate(GRAPHS.values())
        for a, b in graph_edges
    ]
    adjacency = build_adjacency(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    expected = [
        (node, min(component), len(component))
        for node in sorted(adjacency)
        for component in [bfs_depths({node}, adjacency)]
    ]
    assert (
        collect_sorted_tuples(
            graph.connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_matches_reference_implementation(spark, iterations):
    ranks_df = graph.page_rank(
        spark.createDataFrame(GRAPHS["random"], EDGE_SCHEMA), iterations
    )
    expected = page_rank(set(GRAPHS["random"]), iterations)
    assert dict(collect_sorted_tuples(ranks_df, "node", "score")) == pytest.approx(
        expected, rel=1e-12
    )


def compute_co_usage(spark, baskets: list[list[int]], **options):
    rows = [
        ("a/b", str(file_id), f"{action:05d}")
        for file_id, basket in enumerate(baskets)
        for action in basket
    ]
    usages_df = spark.createDataFrame(
        rows, "repo_full_name STRING, file_path STRING, action_name STRING"
    )
    pairs = collect_sorted_tuples(
        campaigns.co_usage(usages_df, **options), "action_a", "action_b", "shared_files"
    )
    return {(int(a), int(b)): shared_files for a, b, shared_files in pairs}


@pytest.mark.parametrize("wide_file", [2, 7, 64])
def test_co_usage_is_exact_for_any_wide_file_threshold(spark, wide_file):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 3, 4, 6, 12, 20])))
        for _ in range(40)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert compute_co_usage(spark, baskets, wide_file=wide_file) == {
        pair: n for pair, n in counts.items() if n >= 5
    }


def test_co_usage_avoids_pair_explosion_on_wide_files(spark):
    wide_baskets = [list(range(40_000))] * 4
    assert compute_co_usage(spark, [*wide_baskets, [1, 2, 3], [2, 3]]) == {
        (1, 2): 5,
        (1, 3): 5,
        (2, 3): 6,
    }

"""Unoptimized pure-Python reference implementations of the reports."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from tests.support.plain_audit import FILE_KEY, REPO_COL, parse_major
from tests.support.plain_scan import Row


def count_repos(rows: Iterable[Row]) -> int:
    return len({row.repo_full_name for row in rows})


def with_name(usages: Iterable[Row]) -> list[Row]:
    return [usage for usage in usages if usage.action_name]


def is_pinned(usage: Row) -> bool:
    return bool(re.fullmatch("[0-9a-fA-F]{40}", usage.action_version or ""))


def is_stable(version: str | None) -> bool:
    return bool(re.fullmatch(r"v?[0-9]+(\.[0-9]+)*", version or ""))


def parse_version(version: str | None) -> tuple[int, ...] | None:
    match = re.fullmatch(r"v?([0-9]{1,9})\.([0-9]{1,9})\.([0-9]{1,9})", version or "")
    return match and tuple(map(int, match.groups()))


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return dict(adjacency)


def bfs_depths(start_nodes: set, adjacency: dict[object, set]) -> dict[object, int]:
    """Return the breadth-first search depth of each reachable node, with ``start_nodes`` at depth 1."""
    depths, frontier, depth = {}, start_nodes, 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for node in frontier for target in adjacency.get(node, ())
        } - depths.keys(), depth + 1
    return depths


def page_rank(edges: set[tuple], iterations: int) -> dict[object, float]:
    adjacency = build_adjacency(edges)
    nodes = {node for edge in edges for node in edge}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - adjacency.keys())
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / len(adjacency[source])
        scores = next_scores
    return scores

"""Helpers for inspecting executed query plans and their metrics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. The DataFrame must already have been collected."""
    return [
        _get_metric(node, "shuffleRecordsWritten")
        for node in _iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def count_files_read(df: DataFrame, column: str) -> int:
    """Count the files scanned to read ``column``. The DataFrame must already have been collected."""
    scans = [
        node for node in _iter_plan_nodes(df) if node.nodeName().startswith("Scan")
    ]
    return sum(
        _get_metric(node, "numFiles")
        for node in scans
        if column in list(node.requiredSchema().fieldNames())
    )


def _iter_plan_nodes(df: DataFrame) -> Iterator:
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()

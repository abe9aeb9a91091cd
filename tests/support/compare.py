"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows, comparing only its columns and allowing rounding error in doubles."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_columns = [name for name in df.columns if name not in double_columns]

    def split_exact_and_doubles(rows: Iterable[dict]) -> list[tuple]:
        return [
            (
                tuple(row[name] for name in exact_columns),
                [row[name] for name in double_columns],
            )
            for row in rows
        ]

    actual_rows = split_exact_and_doubles(collect_dicts(df))
    expected_rows = split_exact_and_doubles(expected)
    actual_counts = Counter(key for key, _ in actual_rows)
    expected_counts = Counter(key for key, _ in expected_rows)
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    diff_message = f"{exact_columns}\n{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert not unexpected and not missing, diff_message
    if double_columns:
        expected_doubles = dict(expected_rows)
        for key, values in actual_rows:
            assert values == [
                value and pytest.approx(value, rel=1e-9)
                for value in expected_doubles[key]
            ], key

"""Helpers for conditional expressions and for avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_case(**cases: Column) -> Column:
    """Return the name of the first true condition, or null if none matches and no ``otherwise`` is chained."""
    (name, condition), *rest = cases.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns through a generator so that predicate pushdown cannot duplicate their expressions."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination in array lambdas."""
    return F.transform(F.array(value), body)[0]

"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

Queries operate on lowercase ASCII. Unsupported syntax relaxes the query, so it never causes false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column
from pyspark.sql import functions as F

# A subpattern is tracked as the exact set of strings it matches until the set exceeds this size.
_MAX_EXACT_STRINGS = 12

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Syntax that Python accepts but interprets differently from Java: nested classes, intersections, \v and comments.
_JAVA_ONLY_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*x")


@dataclass(frozen=True)
class Query:
    """A boolean AND (if ``needs_all``) or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[Query | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds_for(self, trigrams_col: Column) -> Column:
        """Return a boolean column indicating whether an array of trigrams satisfies the query."""
        terms = sorted(
            self.terms,
            key=lambda term: [term] if isinstance(term, str) else sorted(term.trigrams),
        )
        predicates = [
            (
                F.array_contains(trigrams_col, term)
                if isinstance(term, str)
                else term.holds_for(trigrams_col)
            )
            for term in terms
        ]
        return reduce(
            Column.__and__ if self.needs_all else Column.__or__,
            predicates,
            F.lit(self.needs_all),
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern has no required trigrams."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _as_query(_analyze_sequence(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings a sequence matches if there are few enough, otherwise an AND query over its segments."""
    exact_strings, conjuncts = {""}, []
    for analysis in (_analyze_node(*node) for node in nodes):
        if isinstance(analysis, Query):
            exact_strings, conjuncts = {""}, [*conjuncts, exact_strings, analysis]
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            exact_strings, conjuncts = analysis, [*conjuncts, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _combine_queries(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode, argument) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([argument])
    if opcode is syntax.RANGE:
        return _analyze_char_class(range(argument[0], argument[1] + 1))
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        required = _analyze_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return {""} if opcode in _ZERO_WIDTH else MATCH_ALL


def _analyze_char_class(code_points: list[int] | range) -> set[str] | Query:
    is_small_ascii_class = (
        len(code_points) <= _MAX_EXACT_STRINGS and code_points[-1] < 0x80
    )
    return (
        {chr(code_point).lower() for code_point in code_points}
        if is_small_ascii_class
        else MATCH_ALL
    )


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, map(_as_query, branches))


def _as_query(analysis: set[str] | Query) -> Query:
    if isinstance(analysis, Query):
        return analysis
    # A string that contains another alternative as a substring is redundant.
    minimal_strings = [
        text
        for text in analysis
        if not any(other in text for other in analysis - {text})
    ]
    subqueries = (
        Query(
            True, frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in minimal_strings
    )
    return _combine_queries(False, subqueries)


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    queries.discard(MATCH_ALL)
    return queries.pop() if len(queries) == 1 else Query(needs_all, frozenset(queries))

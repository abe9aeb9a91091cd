"""Regex-based credential detection, prefiltered by an inverted trigram index. No Python runs on executors.

Each rule's pattern is compiled to a Boolean trigram query (``build_trigram_query``). The postings for those trigrams
are intersected per document, and a pattern runs only on documents that satisfy its query. A rule with no required
trigrams runs on all documents. Only postings and candidate texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import evaluate_once, let
from workflow_audit.llm.documents import DOC_KEY, select_keyed_texts
from workflow_audit.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize, apply_defaults


@dataclass(frozen=True)
class Rule:
    """A detection rule based on a Java regex, which must not match the empty string.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("cloud_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one posting per lowercased ``trigram`` and key of a document containing it.

    A full index can be persisted, sorted by trigram, and reused with any rules. An index restricted to ``trigrams``
    is much smaller and is sufficient for a single scan.
    """
    pattern = "(?s:...)" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    matches = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    )
    return select_keyed_texts(docs).select(
        F.explode(F.array_distinct(F.transform(matches, F.lower))).alias("trigram"),
        *DOC_KEY,
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan documents for secrets, returning ``doc_id`` and ``spans`` for each input row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Each rule finds its
    leftmost non-overlapping matches and then drops those that are too short. Spans from different rules may overlap.
    They are sorted by start, with ties broken by rule order. Null text is treated as empty and has no spans. Texts
    are never truncated, and ids may be null or duplicated. Empty input produces empty output.

    Args:
        index: A persisted ``build_trigram_index`` result for these documents. If omitted, an index is built for the
            given rules.
    """
    apply_defaults(docs.sparkSession)
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts = select_keyed_texts(docs)
    if indexed_queries:
        texts = bloom_join(
            texts,
            materialize(_find_candidates(docs, indexed_queries, index)),
            DOC_KEY,
            "left",
        )

    spans_by_rule = [
        F.when(
            (
                F.array_contains("rules", rule_id)
                if rule_id in indexed_queries
                else F.lit(True)
            ),
            _match_spans(rule, rule_id),
        )
        for rule_id, rule in enumerate(rules)
    ]
    spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    output_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", evaluate_once(spans=output_spans))


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie-structured regex from sorted, equal-length words to limit the branches tried per match."""
    if words == [""]:
        return ""
    suffixes_by_char = {
        char: [word[1:] for word in group]
        for char, group in groupby(words, lambda word: word[0])
    }
    escaped = {char: f"\\x{{{ord(char):x}}}" for char in suffixes_by_char}
    if all(suffixes == [""] for suffixes in suffixes_by_char.values()):
        return f"[{''.join(escaped.values())}]" if suffixes_by_char else "(?!)"
    return f"(?:{'|'.join(escaped[char] + _build_trie_pattern(suffixes) for char, suffixes in suffixes_by_char.items())})"


def _find_candidates(
    docs: DataFrame, queries: dict[int, Query], index: DataFrame | None
) -> DataFrame:
    """Return the keys of documents that satisfy at least one query, with the matching rule ids in ``rules``.

    Postings are grouped by document rather than by trigram, so a very common trigram does not become a hot key.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    postings = (
        build_trigram_index(docs, trigrams)
        if index is None
        else index.where(F.col("trigram").isin(trigrams))
    )
    doc_trigrams = postings.groupBy(*DOC_KEY).agg(
        F.collect_set("trigram").alias("trigrams")
    )
    matched_rules = [
        F.when(query.holds_for(F.col("trigrams")), rule_id)
        for rule_id, query in queries.items()
    ]
    return doc_trigrams.select(
        *DOC_KEY, evaluate_once(rules=F.array_compact(F.array(*matched_rules)))
    ).where(F.size("rules") > 0)


def _match_spans(rule: Rule, rule_id: int) -> Column:
    """Return the rule's spans in ``text``, or null if the pattern does not match.

    Spark does not expose the offsets of extracted matches, so they are computed from cumulative match and gap lengths.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        values = extract_group(rule.group) if rule.group else matches
        valid_spans = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

    return let(extract_group(0), build_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan: O(log n) array copies instead of quadratic appends."""

    def scan_step(totals: Column, stride: Column) -> Column:
        next_totals = F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - stride))
        )
        return F.when(F.size(totals) > stride, next_totals).otherwise(totals)

    return F.aggregate(F.lit([2**power for power in range(31)]), values, scan_step)

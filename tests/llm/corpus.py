"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc doc_order text_hash row_hash id size count score keep copies weight rank draw hashes marks spans rules hits
    toxic origin start _filter_hash a.b""".split()

_SYLLABLES = "ba ko mi su te ra no vi lu pe do ga é ñ".split()
_UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def random_words(
    rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(
    rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate ``num_words`` random words, grouped into sentences and paragraphs."""
    words = random_words(rng, num_words, syllables)
    sentences = []
    while words:
        length = rng.randint(5, 15)
        sentences += [" ".join(words[:length]).capitalize() + ".", rng.choice("   \n")]
        del words[:length]
    return "".join(sentences[:-1])


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, blank, very short and very long texts, duplicate rows, and null, duplicate, negative and
    extreme IDs.
    """
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "?! 42",
        "🚀 漢字\u00a0İß\x00ǅ",
        "a" * 70_000,
        random_prose(rng, 30_000),
    ]
    duplicate_row = (first_id + 50, random_prose(rng, 60))
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 2,
        *(
            (doc_id, random_prose(rng, 40))
            for doc_id in (first_id + 51, first_id + 51, None, None, -1, -(2**63))
        ),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *string_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text``, ``string_columns`` and the conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *string_columns], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.create_map(F.lit(1), F.lit(2)).alias("map"),
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison. Lists are converted to tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(_to_hashable(row) for row in rows)


def run_sql(statement: str, table_dir: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{table_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).fetchall()


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_UPPER_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))


def shingles(words: list[str], width: int) -> frozenset:
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


@cache
def word_hash(word: bytes) -> int:
    suffixes = (word[start:] for start in range(0, len(word), 8))
    chunks = (
        int.from_bytes(suffix[:8].rjust(8, b"\0"), "little")
        + len(suffix) * 0x9E3779B97F4A7C15
        for suffix in suffixes
    )
    return sum(map(mixed, chunks))


def mixed(value: int) -> int:
    value %= 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value

"""Detect benchmark contamination in documents using a Wu-Manber search for the word n-grams of benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores case,
punctuation and whitespace. The patterns are broadcast, so the documents are never shuffled. A benchmark whose measured
size is too large for one broadcast is split into shards, and the documents are scanned once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.documents import DOC_KEY, select_keyed_rows, select_keyed_texts
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import ALPHANUMERIC, Words
from workflow_audit.llm.workers import struct_of, map_text_column, sanitize_text
from workflow_audit.llm.wu_manber import WuManber
from workflow_audit.operators import ordered
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize, save

# Size limit for a shard's item texts and IDs, excluding its last item. The search tables are about six times as large.
SHARD_BYTES = 2**24

_SEARCH_RESULT_SCHEMA = (
    "n_words LONG, hits ARRAY<STRUCT<start: INT, end: INT>>, item_ids ARRAY<STRING>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search each document for every ``window``-word n-gram of each item, or for the whole item if it is shorter.

    Returns one row per input row: ``doc_id``, ``n_words``, ``hits`` (the code point spans of the matched words,
    deduplicated and sorted) and ``item_ids`` (the IDs of the matched items, as sorted distinct strings).

    A null document or item text has no words, and an item without words never matches. An item with a null ``item_id``
    is searched for but not listed. An n-gram shared by several items lists all of them. Texts are never truncated, and
    document IDs may be null or duplicated. Empty input produces no rows, and an empty benchmark produces no hits.
    """
    texts_df = select_keyed_texts(docs)
    searches = _iter_shard_searches(texts_df, benchmark, window, shard_bytes)
    results_df = texts_df.select("doc_id", *DOC_KEY, F.inline(F.array(next(searches))))
    if (remaining_hits_df := _search_remaining_shards(texts_df, searches)) is not None:
        merged_columns = {
            name: F.sort_array(F.array_union(name, F.coalesce(f"more_{name}", name)))
            for name in ("hits", "item_ids")
        }
        results_df = lookup_join(results_df, remaining_hits_df, DOC_KEY).withColumns(
            merged_columns
        )
    return results_df.select("doc_id", "n_words", "hits", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, preserving all columns."""
    searches = _iter_shard_searches(docs, benchmark, window, shard_bytes)
    clean_df = docs.where(F.size(next(searches)["hits"]) == 0)
    if (
        remaining_hits_df := _search_remaining_shards(
            select_keyed_texts(docs), searches
        )
    ) is not None:
        clean_df = bloom_join(
            select_keyed_rows(clean_df),
            remaining_hits_df.select(*DOC_KEY),
            DOC_KEY,
            "anti",
        ).select("doc.*")
    return clean_df


def _iter_shard_searches(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield an expression that searches the ``text`` column for each benchmark shard. There is always at least one."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    saved_items = save(
        benchmark.select(F.col("item_id").cast("string"), sanitize_text()).distinct(),
        bytes=F.sum(item_bytes),
    )
    shards = [saved_items.rows]
    total_bytes = saved_items.metrics["bytes"] or 0
    if total_bytes > shard_bytes:
        numbered_df = materialize(
            saved_items.rows.withColumn("number", F.monotonically_increasing_id())
        )
        with_offsets_df = materialize(
            ordered.with_running_aggregates(
                numbered_df,
                [],
                ["number"],
                offset=ordered.agg_preceding(F.sum, item_bytes),
            )
        )
        shard_starts = range(0, total_bytes, shard_bytes)
        shards = [
            with_offsets_df.where(
                F.col("offset").between(start, start + shard_bytes - 1)
            )
            for start in shard_starts
        ]
    for shard in shards:
        yield map_text_column(
            docs, _BenchmarkShard(shard.toArrow(), window).find, _SEARCH_RESULT_SCHEMA
        )


def _search_remaining_shards(
    texts_df: DataFrame, searches: Iterator[Column]
) -> DataFrame | None:
    """Merge the hits of the remaining shards, or return None if there are none left. Loads one shard at a time."""
    hit_dfs = [
        materialize(
            texts_df.select(*DOC_KEY, F.inline(F.array(search))).where(
                F.size("hits") > 0
            )
        )
        for search in searches
    ]
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("hits", "item_ids")
    ]
    return (
        materialize(union_all(hit_dfs).groupBy(*DOC_KEY).agg(*agg_exprs))
        if hit_dfs
        else None
    )


class _BenchmarkShard:
    """Search index for one shard. Each pattern length has its own tables so that short patterns do not limit shifts."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.split(
            pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC
        )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        self._ids = items["item_id"].unique().drop_null().sort()
        id_indices = (
            pc.index_in(items["item_id"], self._ids)
            .fill_null(len(self._ids))
            .to_numpy()
        )

        self._searchers: list[tuple[WuManber, np.ndarray]] = []
        pattern_lengths = np.minimum(words.by_text.lengths, window)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            ngram_counts = np.where(
                pattern_lengths == length, words.by_text.lengths - length + 1, 0
            )
            starts = Ragged.ranges(words.by_text.bounds[:-1], ngram_counts)
            self._searchers.append(
                (WuManber(token_ids, starts.values, length), id_indices[starts.owners])
            )

    def find(self, texts: pa.Array) -> pa.StructArray:
        words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
        token_ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        word_rows = words.by_text.owners
        id_count = len(self._ids) + 1
        is_hit = np.zeros(len(token_ids), bool)
        row_item_keys = [np.empty(0, np.int64)]
        for searcher, id_indices in self._searchers:
            starts, patterns = searcher.search(token_ids)
            in_same_text = word_rows[starts] == word_rows[starts + searcher.length - 1]
            starts = starts[in_same_text]
            patterns = patterns[in_same_text]
            for offset in range(searcher.length):
                is_hit[starts + offset] = True
            row_index, pattern_index = np.divmod(
                np.unique(word_rows[starts] * len(searcher.sources) + patterns),
                len(searcher.sources),
            )
            sources = searcher.sources.take(pattern_index)
            row_item_keys.append(
                row_index[sources.owners] * id_count + id_indices[sources.values]
            )

        row_index, id_index = np.divmod(
            np.unique(np.concatenate(row_item_keys)), id_count
        )
        matched_items = Ragged.of_lengths(
            id_index, np.bincount(row_index, minlength=len(texts))
        ).where(id_index < len(self._ids))
        hits = words.by_text.where(is_hit)
        return struct_of(
            n_words=words.by_text.lengths,
            hits=hits.lists_of(words.spans(hits.values, hits.values)),
            item_ids=matched_items.lists_of(self._ids.take(matched_items.values)),
        )

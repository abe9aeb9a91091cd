"""Passage-level deduplication: remove passages shared with an earlier document, using MinHash LSH on paragraphs.

Paragraphs that collide in a band are compared by the exact Jaccard similarity of their shingles, and similar ones are
clustered by connected components. The earliest document in a cluster keeps its copy.

Each line is treated as a paragraph. A passage that was rewrapped or pasted into the middle of a line is not delimited
by line breaks, so each sliding window of ``min_words`` words also gets one MinHash band. Where windows collide but
their context differs, the span shared with other documents is extracted, including small edits, and treated as another
paragraph. An excerpt of a much longer such paragraph falls below the similarity threshold, and is detected only by
exact window matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import evaluate_once
from workflow_audit.llm.documents import DOC_KEY, select_keyed_rows, select_keyed_texts
from workflow_audit.llm.linking import Columns, PersistFn, cluster_similar_sets
from workflow_audit.llm.minhash import Banding, sliding_minimum
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.shingles import FINGERPRINT_COLUMNS, Shingling, JaccardThreshold
from workflow_audit.llm.words import WHITESPACE, Words, byte_mask
from workflow_audit.llm.workers import map_batches, struct_of, sanitize_text
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize, workspace

_SPAN_COLUMNS = ["first_word", "n_words", "is_later"]
_KEY_SCHEMA = "doc_order LONG, text_hash LONG"
_RUN_FIELDS = (
    "band: LONG, first_word: LONG, n_words: LONG, words_hash: LONG, loops: BOOLEAN"
)
_SLIDING_BANDS_SCHEMA = f"{_KEY_SCHEMA}, runs ARRAY<STRUCT<{_RUN_FIELDS}>>"
_WINDOWS_SCHEMA = (
    f"{_KEY_SCHEMA}, windows ARRAY<STRUCT<first_word: LONG, window: LONG>>"
)
_EXCERPTS_SCHEMA = f"doc_id LONG, {_KEY_SCHEMA}, offset LONG, text STRING"
_MERGED_SPANS_SCHEMA = f"{_KEY_SCHEMA}, n_repeated_words LONG, n_removed_words LONG, cuts ARRAY<STRUCT<first_word: LONG, n_words: LONG>>"
_SHINGLE_CHUNK_SIZE = 2048


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.995,
    within_documents: bool = False,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words whose paragraphs all duplicate those of earlier documents.

    Returns one row per input row: ``doc_id``; ``n_repeated_words``, the words in such spans shared with any document;
    ``n_removed_words``; ``removed``, the spans as code point offsets into the original; and the remaining ``text``.

    Exact duplicates are always found. Two paragraphs exactly at the ``similarity`` threshold are compared with
    probability ``recall``, and more similar ones almost surely. A near-duplicate that is not on its own line must also
    share a window's band, which it almost always does. Unless it starts with a capital letter and ends a sentence, a
    few words may remain at its boundaries. Shorter duplicates, such as footers, are kept.

    Documents are ordered by ``doc_id``, with nulls last. Rows that share an id count as one document, so they are not
    deduplicated against each other and duplicate rows get the same result. Null and empty texts are unchanged. Texts
    are never truncated. Empty input yields an empty result.

    Duplicates within a document are kept unless ``within_documents`` is set. In that case they are also counted, and
    all but the first by word offset are removed, including across different texts that share an id. A periodic text
    keeps one repetition.
    """
    texts = select_keyed_texts(docs)
    banding = Banding.tuned(similarity, recall)
    shingling = Shingling(shingle_words, by_paragraph=True)
    threshold = JaccardThreshold.of(similarity)
    with workspace(docs.sparkSession, "passage-dedup") as persist:
        exact_spans, excerpts = _find_cross_line_duplicates(
            texts, min_words, within_documents, persist
        )
        with_excerpts = union_all([texts, excerpts])
        spans = _find_duplicate_paragraphs(
            with_excerpts, shingling, banding, threshold, within_documents, persist
        )
        spans = spans.unionByName(exact_spans)
        spans_by_doc = spans.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct(*_SPAN_COLUMNS)).alias("marks"),
            F.sum("n_words").alias("n"),
        )
        merged = map_batches(
            spans_by_doc.where(F.col("n") >= min_words),
            partial(_merge_duplicate_spans, min_words),
            _MERGED_SPANS_SCHEMA,
        )
        affected_docs = materialize(merged.where("n_repeated_words > 0"))

    apply_cuts_udf = F.arrow_udf(
        _apply_cuts, "removed ARRAY<STRUCT<start: INT, end: INT>>, text STRING"
    )
    text = F.when(F.size("cuts") > 0, sanitize_text("doc.text"))
    joined = bloom_join(
        select_keyed_rows(docs.select("doc_id", "text")), affected_docs, DOC_KEY, "left"
    )
    return joined.select("*", evaluate_once(cut=apply_cuts_udf(text, "cuts"))).select(
        "doc.doc_id",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_repeated_words", "n_removed_words")
        ),
        "cut.removed",
        F.coalesce("cut.text", "doc.text").alias("text"),
    )


def _find_duplicate_paragraphs(
    texts: DataFrame,
    shingling: Shingling,
    banding: Banding,
    threshold: JaccardThreshold,
    within_documents: bool,
    persist: PersistFn,
) -> DataFrame:
    """Return a span for each paragraph whose cluster occurs in another document.

    With ``within_documents``, another position in the same document also counts.
    """
    paragraphs = persist(shingling.describe(texts, banding.keys))
    postings = paragraphs.select(
        *DOC_KEY, *FINGERPRINT_COLUMNS, "size", F.explode("hashes").alias("band")
    )
    hash_prefix = F.shiftright("set_hash", 32)
    buckets = postings.groupBy("band").agg(
        F.count("*").alias("bucket_size"),
        (F.min(hash_prefix) < F.max(hash_prefix)).alias("mixed"),
    )
    candidates = persist(
        bloom_join(postings, persist(buckets.where("mixed").drop("mixed")), ["band"])
        .groupBy(*FINGERPRINT_COLUMNS, "size")
        .agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.collect_set("band").alias("keys"),
            F.max(F.struct("bucket_size", "band"))["band"].alias("anchor"),
            F.avg("bucket_size").alias("bucket_size"),
        )
        .select("*", "first.*", F.monotonically_increasing_id().alias("id"))
    )
    routing_cols = {
        "weight": F.expr("1L"),
        "salt": F.col("set_hash"),
        "typicality": F.col("bucket_size") * F.size("keys"),
    }
    sets = shingling.with_shingles(candidates, texts).withColumns(routing_cols)
    sets = persist(
        sets.select("id", "size", "shingles", "keys", "anchor", *routing_cols)
    )
    components = cluster_similar_sets(
        sets, partial(_match_by_overlap, threshold), persist
    ).join(candidates.select("id", *FINGERPRINT_COLUMNS), "id")

    cluster_key = F.struct(
        "component",
        F.when(F.isnull("component"), F.struct(*FINGERPRINT_COLUMNS)).alias("alone"),
    )
    occurrences = paragraphs.select(
        *DOC_KEY, "first_word", "n_words", *FINGERPRINT_COLUMNS
    )
    clustered = lookup_join(occurrences, components, FINGERPRINT_COLUMNS).select(
        *DOC_KEY, "first_word", "n_words", cluster_key.alias("cluster")
    )
    spans = _filter_repeated_clusters(
        persist(clustered), "cluster", within_documents, persist, apart=F.col("n_words")
    )
    return spans.select(*DOC_KEY, *_SPAN_COLUMNS).distinct()


def _find_cross_line_duplicates(
    texts: DataFrame, min_words: int, within_documents: bool, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicate spans and candidate near-duplicate excerpts.

    Each step's intermediate tables are released as soon as it completes.
    """
    spark = texts.sparkSession
    with workspace(spark, "suspects") as persist_candidates:
        with workspace(spark, "bands") as persist_step:
            runs = persist_candidates(
                _find_colliding_runs(texts, min_words, within_documents, persist_step)
            )
        candidates = _get_texts_with_unresolved_runs(texts, runs, persist_candidates)
        with workspace(spark, "windows") as persist_step:
            spans = persist(
                _find_duplicate_windows(
                    runs, candidates, min_words, within_documents, persist_step
                )
            )
        return spans, persist(
            _extract_shared_excerpts(
                candidates, min_words, within_documents, persist_candidates
            )
        )


def _find_colliding_runs(
    texts: DataFrame, width: int, within_documents: bool, persist: PersistFn
) -> DataFrame:
    """Return the runs of windows whose band also occurs in another document or, with ``within_documents``, position.

    If all runs in a bucket have identical words, they are flagged ``all_equal`` and need no further verification.
    """
    bands = persist(
        map_batches(
            texts,
            partial(_compute_sliding_bands, width, within_documents),
            _SLIDING_BANDS_SCHEMA,
        )
    )
    bands = bands.select(*DOC_KEY, F.inline("runs"))
    all_equal = (F.min("words_hash") == F.max("words_hash")).alias("all_equal")
    runs = _filter_repeated_clusters(
        bands, "band", within_documents, persist, all_equal
    )
    if within_documents:
        # A run flagged ``loops`` may contain duplicate windows, which bucket collisions do not reveal.
        runs = union_all(
            [
                runs.where("NOT loops"),
                bands.where("loops").withColumn("all_equal", F.lit(False)),
            ]
        )
    return runs.select(*DOC_KEY, *_SPAN_COLUMNS, "all_equal").distinct()


def _get_texts_with_unresolved_runs(
    texts: DataFrame, runs: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the distinct texts with ``runs`` that still need verification."""
    unresolved_runs = F.collect_list(F.struct("first_word", "n_words")).alias("runs")
    runs_by_text = persist(
        runs.where("NOT all_equal").groupBy(*DOC_KEY).agg(unresolved_runs)
    )
    return persist(bloom_join(texts, runs_by_text, DOC_KEY).dropDuplicates(DOC_KEY))


def _find_duplicate_windows(
    runs: DataFrame,
    candidates: DataFrame,
    width: int,
    within_documents: bool,
    persist: PersistFn,
) -> DataFrame:
    """Return spans for the ``all_equal`` runs, and for each window of the other runs that also occurs elsewhere."""
    duplicates = _find_shared_windows(
        candidates, partial(_expand_runs_to_windows, width), within_documents, persist
    )
    return union_all(
        [runs.where("all_equal"), duplicates.withColumn("n_words", F.lit(width))]
    ).select(*DOC_KEY, *_SPAN_COLUMNS)


def _extract_shared_excerpts(
    candidates: DataFrame, min_words: int, within_documents: bool, persist: PersistFn
) -> DataFrame:
    """Extract long spans of winnowed windows that also occur elsewhere, bridging small gaps, as one-line excerpts."""
    texts = candidates.drop("runs")
    width = max(min_words // 4, 1)
    shared_windows = _find_shared_windows(
        texts, partial(_winnow_windows, width), within_documents, persist
    )
    windows_by_text = texts.join(
        persist(
            shared_windows.groupBy(*DOC_KEY).agg(
                F.collect_list("first_word").alias("shared")
            )
        ),
        DOC_KEY,
    )
    return map_batches(
        windows_by_text, partial(_build_excerpts, width, min_words), _EXCERPTS_SCHEMA
    )


def _find_shared_windows(
    texts: DataFrame,
    select_windows: Callable[[pa.RecordBatch], dict],
    within_documents: bool,
    persist: PersistFn,
) -> DataFrame:
    windows = persist(map_batches(texts, select_windows, _WINDOWS_SCHEMA))
    return _filter_repeated_clusters(
        windows.select(*DOC_KEY, F.inline("windows")),
        "window",
        within_documents,
        persist,
    )


def _filter_repeated_clusters(
    occurrences: DataFrame,
    cluster_col: str,
    within_documents: bool,
    persist: PersistFn,
    *extra_aggs: Column,
    apart: Column | None = None,
) -> DataFrame:
    """Keep the rows of clusters that occur at multiple positions, adding ``is_later`` and any extra aggregates.

    ``is_later`` flags occurrences after the cluster's first. Without ``within_documents``, a whole document counts as
    one position. With it, an occurrence in the same text as the first counts only if it starts at least ``apart`` words
    later, so that a line and an excerpt extracted from it are not treated as duplicates of each other.
    """
    position = F.col("doc_order")
    first = F.min("doc_order")
    if within_documents:
        position = F.struct("doc_order", "first_word", "text_hash")
        end_position = (
            position
            if apart is None
            else position.withField("first_word", F.col("first_word") + apart - 1)
        )
        first = F.min(F.struct(position.alias("place"), end_position.alias("reach")))

    def is_later(other: Column) -> Column:
        if not within_documents:
            return other > F.col("first")
        is_same_text = other["text_hash"] == F.col("first.place.text_hash")
        return other > F.when(is_same_text, F.col("first.reach")).otherwise(
            F.col("first.place")
        )

    cluster_bounds = occurrences.groupBy(cluster_col).agg(
        first.alias("first"), F.max(position).alias("last"), *extra_aggs
    )
    repeated_clusters = persist(
        cluster_bounds.where(is_later(F.col("last"))).drop("last")
    )
    return bloom_join(occurrences, repeated_clusters, [cluster_col]).withColumn(
        "is_later", is_later(position)
    )


def _match_by_overlap(
    threshold: JaccardThreshold, sets: Columns, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Test each left-right pair against the threshold, using exact overlaps from set-shingle incidence matrix products."""
    shingles = sets["shingles"].take(np.append(left, right))
    order = np.argsort(shingles.values)
    set_ids = shingles.owners[order]
    shingle_ids = np.unique(shingles.values[order], return_inverse=True)[1]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, shingle_ids[-1] + 1, _SHINGLE_CHUNK_SIZE):
        chunk = slice(
            *np.searchsorted(
                shingle_ids, [chunk_start, chunk_start + _SHINGLE_CHUNK_SIZE]
            )
        )
        incidence = np.zeros(
            (len(shingles), shingle_ids[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - chunk_start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return threshold.is_met(
        overlaps, np.add.outer(sets["size"][left], sets["size"][right])
    )


def _compute_sliding_bands(
    width: int, detect_loops: bool, batch: pa.RecordBatch
) -> dict:
    """Compute each window's MinHash and emit one entry per run of consecutive windows with the same value.

    Shingles are a third of the window width. A run is flagged ``loops`` if its minimum shingle occurs more than once,
    which is a necessary condition for two of its windows to be equal.
    """
    words = Words.split(pc.ascii_lower(batch["text"]))
    shingle_width = (width + 2) // 3
    shingle_starts = np.arange(len(words.starts) - shingle_width + 1)
    shingles = words.run_hashes(shingle_starts, shingle_starts + shingle_width)
    min_hashes = sliding_minimum(shingles, width - shingle_width + 1)
    windows = Ragged.ranges(0, np.maximum(words.by_text.lengths - width + 1, 0))
    bands = windows.holding(
        min_hashes[windows.values + words.by_text.bounds[windows.owners]].view(np.int64)
    )
    is_run_start = bands.run_starts()
    run_offsets = windows.where(is_run_start)
    n_words = (
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)) + width - 1
    )
    starts = run_offsets.values + words.by_text.bounds[run_offsets.owners]
    words_hash = words.run_hashes(starts, starts + n_words).view(np.int64)
    band = bands.values[is_run_start]
    loops = np.zeros(len(starts), bool)
    if detect_loops:
        shingle_indices = Ragged.ranges(starts, n_words - shingle_width + 1)
        loops = (
            shingle_indices.holding(
                shingles.view(np.int64)[shingle_indices.values]
                == band[shingle_indices.owners]
            ).sums()
            > 1
        )
    runs = struct_of(
        band=band,
        first_word=run_offsets.values,
        n_words=n_words,
        words_hash=words_hash,
        loops=loops,
    )
    return {name: batch[name] for name in DOC_KEY} | {
        "runs": run_offsets.lists_of(runs)
    }


def _expand_runs_to_windows(width: int, batch: pa.RecordBatch) -> dict:
    words = Words.split(pc.ascii_lower(batch["text"]))
    runs = batch["runs"].flatten()
    starts = (
        runs.field("first_word").to_numpy()
        + words.by_text.bounds[batch["runs"].value_parent_indices().to_numpy()]
    )
    return _hash_windows_at(
        Ragged.ranges(starts, runs.field("n_words").to_numpy() - width + 1).values,
        width,
        words,
        batch,
    )


def _winnow_windows(width: int, batch: pa.RecordBatch) -> dict:
    """Select windows by winnowing, so that every copy of a passage selects the same ones regardless of context.

    The window with the minimum hash is selected from every ``width`` consecutive windows. Windows that start with a
    capital letter or end a sentence are also selected, since they are likely paragraph boundaries.
    """
    words = Words.split(pc.ascii_lower(batch["text"]))
    is_capitalized = pc.utf8_is_upper(
        pc.utf8_slice_codeunits(Words.split(batch["text"]).strings(), 0, 1)
    )

    def get_span_starts(length: int) -> np.ndarray:
        return Ragged.ranges(
            words.by_text.bounds[:-1], np.maximum(words.by_text.lengths - length + 1, 0)
        ).values

    window_starts = get_span_starts(width)
    group_starts = get_span_starts(2 * width - 1)
    hashes = np.zeros(len(words.starts) + width, np.uint64)
    is_selected = np.zeros(len(words.starts), bool)
    hashes[window_starts] = words.run_hashes(window_starts, window_starts + width)
    is_selected[window_starts] = is_capitalized.to_numpy(zero_copy_only=False)[
        window_starts
    ]
    is_selected[window_starts] |= byte_mask(
        words.data[words.ends[window_starts + width - 1] - 1], b".!?"
    )
    is_selected[
        group_starts + sliding_window_view(hashes, width).argmin(axis=1)[group_starts]
    ] = True
    return _hash_windows_at(np.flatnonzero(is_selected), width, words, batch)


def _hash_windows_at(
    starts: np.ndarray, width: int, words: Words, batch: pa.RecordBatch
) -> dict:
    rows = words.by_text.owners[starts]
    hashes = words.run_hashes(starts, starts + width).view(np.int64)
    windows = struct_of(first_word=starts - words.by_text.bounds[rows], window=hashes)
    starts_by_row = Ragged.of_lengths(starts, np.bincount(rows, minlength=len(batch)))
    return {name: batch[name] for name in DOC_KEY} | {
        "windows": starts_by_row.lists_of(windows)
    }


def _build_excerpts(width: int, min_words: int, batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    shared_starts = Ragged.from_arrow(batch["shared"])
    offsets, lengths = _merge_intervals(
        shared_starts.owners,
        shared_starts.values,
        shared_starts.values + width,
        len(batch),
        min_words,
        2 * width,
    )
    word_indices = Ragged.ranges(
        offsets + words.by_text.bounds[lengths.owners], lengths.values
    )
    lines = pc.binary_join(
        word_indices.lists_of(words.strings().take(word_indices.values)), " "
    )
    return {name: batch[name].take(lengths.owners) for name in ("doc_id", *DOC_KEY)} | {
        "offset": offsets,
        "text": lines,
    }


def _merge_duplicate_spans(min_words: int, batch: pa.RecordBatch) -> dict:
    rows = batch["marks"].value_parent_indices().to_numpy()
    spans = batch["marks"].flatten()
    first_word, n_words, is_later = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    intervals = np.stack([rows, first_word, first_word + n_words])
    _, repeated_lengths = _merge_intervals(*intervals, len(batch), min_words)
    removed_starts, removed_lengths = _merge_intervals(
        *intervals[:, is_later], len(batch), min_words
    )
    return {name: batch[name] for name in DOC_KEY} | {
        "n_repeated_words": repeated_lengths.sums(),
        "n_removed_words": removed_lengths.sums(),
        "cuts": removed_lengths.lists_of(
            struct_of(first_word=removed_starts, n_words=removed_lengths.values)
        ),
    }


def _merge_intervals(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    row_count: int,
    min_length: int,
    max_gap: int = 0,
) -> tuple[np.ndarray, Ragged]:
    """Merge intervals at most ``max_gap`` apart. Return the starts and per-row lengths of those reaching ``min_length``."""
    # Pack the row index into the high bits so that intervals from different texts never merge.
    start_keys = np.sort((rows << 32) + starts)
    end_keys = np.sort((rows << 32) + ends)
    is_after_gap = start_keys > np.append(-1, end_keys + max_gap)[:-1]
    start_keys = start_keys[is_after_gap]
    end_keys = end_keys[np.roll(is_after_gap, -1)]
    is_long = end_keys - start_keys >= min_length
    merged_rows, merged_starts = np.divmod(start_keys[is_long], 2**32)
    return merged_starts, Ragged.of_lengths(
        (end_keys - start_keys)[is_long], np.bincount(merged_rows, minlength=row_count)
    )


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Return the removed spans as code point offsets and the remaining text, which is null if nothing is removed."""
    words, (first_word, n_words) = Words.split(texts), (
        field.to_numpy() for field in cuts.flatten().flatten()
    )
    cuts_by_text = Ragged.of_lengths(
        first_word, cuts.value_lengths().fill_null(0).to_numpy()
    )
    starts = first_word + words.by_text.bounds[cuts_by_text.owners]
    spans = cuts_by_text.lists_of(words.spans(starts, starts + n_words - 1))
    remaining = [
        _remove_spans(text.as_py(), text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans.to_pylist())
    ]
    return struct_of(removed=spans, text=pa.array(remaining, pa.string()))


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    """Remove the spans, joining the remaining pieces with a newline if one was adjacent and a space otherwise."""
    whitespace = WHITESPACE.decode()
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    head, *rest = (text[start:end] for start, end in zip(starts, ends))
    pieces = [head]
    for piece in rest:
        before = pieces[-1].rstrip(whitespace)
        after = piece.lstrip(whitespace)
        adjacent_whitespace = pieces[-1].removeprefix(before) + piece.removesuffix(
            after
        )
        separator = "\n" if "\n" in adjacent_whitespace else " "
        pieces[-1:] = [before, separator if before and after else "", after]
    return "".join(pieces)

"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. Documents with identical shingle sets are deduplicated into one equivalence class.
2. A set is pruned if too many of its shingles are unique to it to reach the threshold. A small range of hash values
   is enough to prune most sets, so only that range is shuffled at first; the remaining sets are then counted in full.
3. Shingles are ordered globally by the number of sets that contain them. A set's *path* is its shared shingles, most
   frequent first. Sets of equal size that differ only in their unique shingles have the same path, stored once.
4. Similar sets must share one of their rarest shingles (prefix filtering). Blocks of paths that do so are sent to the
   same task, where one block is indexed in a trie and the other probes it (``linking``, ``prefix_tree``).

Finding the links never shuffles text or materializes pairs as rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.control import let
from workflow_audit.llm.documents import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    row_hash,
)
from workflow_audit.llm.linking import Columns, PersistFn, cluster_similar_sets
from workflow_audit.llm.prefix_tree import PrefixTree
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.shingles import FINGERPRINT_COLUMNS, Shingling, JaccardThreshold
from workflow_audit.operators.keyed import lookup_join
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize, workspace

# The prefilter samples this multiple of the fraction of shingles by which two linked sets may differ.
_PREFILTER_MARGIN = 1.6


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets meet the ``similarity`` threshold, and return one row per input row.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected component)
    and, with ``count_links``, ``n_links`` (the number of other rows it is similar to). Counting links compares all
    pairs in a group of near-duplicates, whereas finding components alone costs about one comparison per duplicate.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or wordless text has no shingles and
    no links. Texts are never truncated, and the threshold is inclusive. Each row is a separate document, so duplicate
    rows link to each other. Null ids are ignored when choosing ``component_id``, which is null only if all ids in the
    component are. Empty input produces empty output.
    """
    components = _compute_components(
        docs, Shingling(shingle_words), JaccardThreshold.of(similarity), count_links
    )
    return components.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        *["n_links"] * count_links,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` as in ``jaccard_join``, without the cost of counting links."""
    components = _compute_components(
        docs,
        Shingling(shingle_words),
        JaccardThreshold.of(similarity),
        count_links=False,
    )
    return components.select("doc_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Ties are broken by a hash of the row contents. Rows without words are always kept.
    """
    components = _compute_components(
        docs,
        Shingling(shingle_words),
        JaccardThreshold.of(similarity),
        count_links=False,
    )
    is_canonical = (F.struct(*DOC_KEY) == F.col("keeper")).alias("stays")
    duplicate_keys = materialize(
        components.where(F.col("component_rows") > 1)
        .select(*DOC_KEY, is_canonical)
        .distinct()
    )
    singletons = bloom_join(select_keyed_rows(docs), duplicate_keys, DOC_KEY, "anti")
    candidates = bloom_join(
        select_keyed_rows(docs), duplicate_keys.where("stays"), DOC_KEY, "semi"
    )
    canonical_docs = candidates.groupBy(*DOC_KEY).agg(
        F.min_by("doc", row_hash(docs, F.col("doc"))).alias("doc")
    )
    return singletons.unionByName(canonical_docs).select("doc.*")


def _compute_components(
    docs: DataFrame,
    shingling: Shingling,
    threshold: JaccardThreshold,
    count_links: bool,
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "jaccard-join") as persist:
        sample_fraction = _PREFILTER_MARGIN * (
            1 - threshold.numerator / threshold.denominator
        )
        doc_summaries = persist(
            shingling.describe(texts, partial(_filter_lowest_hashes, sample_fraction))
        )
        distinct_sets = persist(_group_identical_sets(doc_summaries, threshold))
        candidate_sets = shingling.with_shingles(
            distinct_sets.where("may_link"), texts
        ).select("id", "size", "copies", "shingles")
        paths = persist(
            _build_prefix_paths(persist(candidate_sets), threshold, persist)
        )
        distinct_paths = persist(_deduplicate_paths(paths, threshold))
        clusters = cluster_similar_sets(
            distinct_paths.drop("path"),
            partial(_match_by_prefix_tree, threshold),
            persist,
            count_links,
        )

        path_clusters = (
            distinct_paths.join(clusters, "id", "left")
            .withColumnRenamed("id", "path_id")
            .drop("size")
        )
        set_clusters = distinct_sets.join(
            lookup_join(paths.select("id", "path"), path_clusters, "path"), "id", "left"
        )
        label = F.coalesce(
            "component", F.when(F.col("twins_link"), F.col("path_id")), "id"
        )
        same_path_links = (
            F.when(F.col("twins_link"), F.col("weight")).otherwise(F.col("copies")) - 1
        )
        n_links = (
            same_path_links + F.zeroifnull("links")
            if count_links
            else F.lit(None).cast("long")
        )
        labelled = persist(
            set_clusters.select(
                *FINGERPRINT_COLUMNS,
                *DOC_KEY,
                "doc_id",
                "copies",
                label.alias("label"),
                n_links.alias("n"),
            )
        )

        components = labelled.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOC_KEY)).alias("keeper"),
            F.sum("copies").alias("component_rows"),
        )
        set_components = lookup_join(
            labelled.select(*FINGERPRINT_COLUMNS, "label", "n"), components, "label"
        )
        doc_components = lookup_join(
            doc_summaries.select("doc_id", *DOC_KEY, "size", *FINGERPRINT_COLUMNS),
            set_components,
            FINGERPRINT_COLUMNS,
        )
        coalesced_cols = {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.zeroifnull("n"),
        }
        return materialize(
            doc_components.withColumns(coalesced_cols).drop(
                *FINGERPRINT_COLUMNS, "label", "n"
            )
        )


def _filter_lowest_hashes(share: float, sets: Ragged) -> Ragged:
    return sets.where(sets.values >> 32 < int(share * 2**32))


def _group_identical_sets(
    doc_summaries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per distinct set. ``may_link`` is false if too many of its shingles are provably unique to it."""
    by_shingle = doc_summaries.select(
        F.explode("hashes").alias("shingle"), "set_hash"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last")
    ).where("set_hash = last")
    unique_counts = unique_shingles.groupBy("set_hash").agg(F.count("*").alias("own"))

    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    distinct_sets = (
        doc_summaries.where("size > 0")
        .groupBy(*FINGERPRINT_COLUMNS, "size")
        .agg(F.count("*").alias("copies"), first_doc)
    )
    can_meet_threshold = F.col("size") - F.zeroifnull("own") >= threshold.least_overlap(
        F.col("size")
    )
    # Shingles carry only half of their set's fingerprint. If two sets collide on that half, the count is unreliable.
    has_collision = F.count("*").over(Window.partitionBy("set_hash")) > 1
    flagged_sets = distinct_sets.join(unique_counts, "set_hash", "left").withColumn(
        "may_link", can_meet_threshold | has_collision
    )
    set_id = F.monotonically_increasing_id().alias("id")
    return flagged_sets.select(
        set_id, *FINGERPRINT_COLUMNS, "size", "copies", "first.*", "may_link"
    )


def _build_prefix_paths(
    sets: DataFrame, threshold: JaccardThreshold, persist: PersistFn
) -> DataFrame:
    """Collect each set's ``shared`` shingles with their frequencies, rarest first, and drop sets with too few."""
    postings = sets.select("id", F.explode("shingles").alias("shingle"))
    frequencies = persist(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    shared = (
        postings.join(frequencies, "shingle")
        .groupBy("id")
        .agg(sorted_shingles.alias("shared"))
    )
    path = F.struct(
        "size",
        F.xxhash64("shared").alias("hash"),
        F.xxhash64("size", "shared.shingle").alias("check"),
    )
    can_meet_threshold = F.size("shared") >= threshold.least_overlap(F.col("size"))
    return (
        shared.join(sets.drop("shingles"), "id")
        .where(can_meet_threshold)
        .withColumn("path", path)
    )


def _deduplicate_paths(paths: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per path with its blocking keys. ``twins_link`` is true if sets with that path link to each other."""
    distinct_paths = paths.groupBy("path", "size").agg(
        F.min("id").alias("id"),
        F.sum("copies").alias("weight"),
        F.first("shared").alias("shared"),
    )
    prefix_length = (
        F.size("shared") - threshold.least_overlap(F.col("size")) + 1
    ).cast("int")
    # The anchor is a MinHash over shingles about as frequent as the most frequent prefix key. Near-duplicates agree on
    # it, and it excludes boilerplate, which would put unrelated sets in the same group.
    anchor_candidates = let(
        F.element_at("shared", prefix_length)["holders"],
        lambda max_freq: F.filter(
            "shared", lambda entry: entry["holders"].between(max_freq / 2, max_freq * 2)
        ),
    )
    total_frequency = F.aggregate(
        "shared.holders", F.lit(0.0), lambda acc, freq: acc + freq
    )
    return distinct_paths.select(
        "id",
        "path",
        "size",
        "weight",
        F.col("shared.shingle").alias("shingles"),
        F.col("shared.holders").alias("holders"),
        threshold.is_met(F.size("shared").cast("long"), 2 * F.col("size")).alias(
            "twins_link"
        ),
        F.slice("shared.shingle", 1, prefix_length).alias("keys"),
        F.array_min(anchor_candidates["shingle"]).alias("anchor"),
        F.col("path.check").alias("salt"),
        (total_frequency / F.col("size")).alias("typicality"),
    )


def _match_by_prefix_tree(
    threshold: JaccardThreshold,
    sets: Columns,
    build_rows: np.ndarray,
    probe_rows: np.ndarray,
) -> np.ndarray:
    all_rows = np.append(build_rows, probe_rows)
    shingles = sets["shingles"].take(all_rows)
    frequencies = sets["holders"].take(all_rows)
    _, first_indices, inverse = np.unique(
        shingles.values, return_index=True, return_inverse=True
    )
    rank = np.argsort(np.argsort(-frequencies.values[first_indices], kind="stable"))
    paths = shingles.holding(rank[inverse]).sorted()
    tree = PrefixTree(paths.take(np.arange(len(build_rows))), sets["size"][build_rows])
    return tree.similar_to(
        paths.take(np.arange(len(build_rows), len(all_rows))),
        sets["size"][probe_rows],
        threshold,
    )

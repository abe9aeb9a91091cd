"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to the posting lists (inverted files) of
the first few. A query probes only the posting lists of its own nearest pivots. Within a list, vectors are ranked by
footrule distance from the query and reranked by exact inner product (see ``pivots``). The nearest lists are probed
first, and the resulting score threshold prunes most of the inner products in the remaining lists.

The number of lists to probe depends on the data: few if it is clustered, many if it is not. The probe count is
therefore calibrated on a sample of the queries, whose true neighbours are found by brute force.

Each task handles one slice of a posting list and one block of its queries, so a skewed pivot is spread over as many
tasks as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.llm.pivots import Pivots, to_dense_matrix, rerank_candidates
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.workers import map_batches
from workflow_audit.operators.keyed import union_all
from workflow_audit.session import WriteResult, materialize, save, workspace

SLICE_ROWS = 2**12
BLOCK_ROWS = 2**11
MAX_PIVOTS = 2**14

_PIVOT_CANDIDATES = 8
_QUERY_BATCH_SIZE = 2**8
_PAIRS_PER_TASK = 2**23
_POSTING_LIST_KEY = ["dimension", "pivot"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes queries and a slice of one posting list, and returns a reranking priority for each query-vector pair.
_Ranker = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose materialized ``entries`` hold each vector's ``vec_id``, ``embedding`` and nearest ``pivots``."""

    pivots: Pivots
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    pivot_count: int | None = None,
    prefix_length: int = 64,
    postings_per_vector: int = 3,
    sample_size: int = 2**15,
    seed: int = 0,
) -> PermutationIndex:
    """Index every valid row of ``vec_id`` and ``embedding``. Pivots are selected from at most ``sample_size`` rows.

    The pivot count defaults to twice the square root of the row count. A row is dropped if its id is null, or if its
    vector is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the greatest
    vector when they differ.
    """
    if pivot_count is not None and not 0 < pivot_count <= MAX_PIVOTS:
        raise ValueError(f"There can be 1 to {MAX_PIVOTS} pivots, not {pivot_count}.")
    valid_vectors = save(_clean_vectors(vectors))
    pivot_count = pivot_count or min(
        2 * math.isqrt(valid_vectors.row_count) + 1, MAX_PIVOTS
    )
    sample = _sample_vectors(
        valid_vectors, min(sample_size, _PIVOT_CANDIDATES * pivot_count), seed
    ).toArrow()
    pivots = Pivots.spread_over(
        _get_embeddings(sample), pivot_count, prefix_length, postings_per_vector
    )
    return PermutationIndex(
        pivots,
        materialize(
            _assign_pivots(valid_vectors.rows, partial(_compute_prefixes, pivots))
        ),
    )


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.985,
    calibration_size: int = 200,
    first_batch: int = 12,
) -> DataFrame:
    """Return the approximate top ``k`` per valid query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    A query never matches its own id or vectors of a different dimension. Ties are broken by the smaller id. If there
    are fewer than ``k`` candidates, all are returned. The result is empty if there are no queries or the index is empty.

    Args:
        target_recall: Probe enough posting lists to cover this fraction of the true neighbours in a sample of
            ``calibration_size`` queries.
        first_batch: The number of vectors per posting list to rerank initially, plus ``2 * k`` in the nearest lists.
    """
    with workspace(queries.sparkSession, "neighbours") as persist:
        entries = persist(_limit_duplicate_vectors(index.entries, k))
        valid_queries = save(_clean_vectors(queries))
        probe_count = _estimate_probe_count(
            index.pivots,
            entries,
            persist(_sample_vectors(valid_queries, calibration_size)),
            k,
            target_recall,
        )
        route = partial(
            _route_queries,
            index.pivots,
            probe_count,
            _count_vectors_per_pivot(index.pivots, entries),
            k,
        )
        probes = persist(_assign_pivots(valid_queries.rows, route)).select(
            "*", F.posexplode("pivots").alias("turn", "pivot")
        )
        postings = entries.withColumn(
            "pivot", F.explode(F.slice("pivots", 1, index.pivots.posted_in))
        )
        search = partial(
            _search_postings, postings, k=k, rank=partial(_by_footrule, index.pivots)
        )

        is_near = F.col("turn") <= probe_count // 10
        near_probes = probes.where(is_near).withColumn("floor", F.lit(-math.inf))
        initial_top_k = persist(
            _select_top_k(search(near_probes, first_batch=2 * k + first_batch), k)
        )
        thresholds = initial_top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        far_probes = (
            probes.where(~is_near)
            .join(thresholds, "vec_id", "left")
            .fillna(-math.inf, "floor")
        )
        return materialize(
            _select_top_k(
                union_all(
                    [
                        initial_top_k.drop("rank"),
                        search(far_probes, first_batch=first_batch),
                    ]
                ),
                k,
            )
        )


def exact_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` by brute force. Intended for a sample of the queries."""
    return _brute_force_search(index.entries, _clean_vectors(queries), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).head()
    return hits / total if total else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Keep floats as floats to halve the shuffle size. They are widened losslessly to doubles when multiplied.
    embedding_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = typed_vectors.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(vectors: WriteResult, size: int, seed: int = 0) -> DataFrame:
    # Filter before the limit; otherwise every task would send a full-size sample to be merged.
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(vectors.row_count + 1))
    return (
        vectors.rows.where(sample_key <= size).orderBy(sample_key, "vec_id").limit(size)
    )


def _limit_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among identical vectors, as only those can appear in a query's top ``k``.

    The other duplicates are dropped map-side.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        entries.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _estimate_probe_count(
    pivots: Pivots,
    entries: DataFrame,
    sample_queries: DataFrame,
    k: int,
    target_recall: float,
) -> int:
    posting_pivots = entries.select(
        "vec_id", F.slice("pivots", 1, pivots.posted_in).alias("homes")
    )
    ground_truth = (
        _brute_force_search(entries, sample_queries, k)
        .join(posting_pivots, "vec_id")
        .toArrow()
    )
    queries = sample_queries.toArrow().sort_by("vec_id")
    if not len(ground_truth):
        return len(pivots)
    pivot_ranks = np.argsort(pivots.permutations(_get_embeddings(queries)), axis=1)
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    first_hit_ranks = pivot_ranks[
        query_indices[:, None], _column_to_matrix(ground_truth, "homes")
    ].min(axis=1)
    return int(np.quantile(first_hit_ranks, target_recall, method="higher")) + 1


def _count_vectors_per_pivot(pivots: Pivots, entries: DataFrame) -> np.ndarray:
    """Count the vectors by nearest pivot, considering only those with the same dimension as the pivots."""
    same_dimension = entries.where(F.size("embedding") == len(pivots.centre))
    nearest_pivots, counts = (
        same_dimension.groupBy(F.get("pivots", 0)).count().toArrow().columns
    )
    return np.bincount(nearest_pivots.to_numpy(), counts.to_numpy(), len(pivots))


def _assign_pivots(
    vectors: DataFrame, select_pivots: Callable[[Ragged], list[np.ndarray]]
) -> DataFrame:
    schema = f"vec_id LONG, embedding {vectors.schema['embedding'].dataType.simpleString()}, pivots ARRAY<SHORT>"
    return map_batches(vectors, partial(_choose_pivots, select_pivots), schema)


def _choose_pivots(
    select_pivots: Callable[[Ragged], list[np.ndarray]], batch: pa.RecordBatch
) -> dict:
    chunks = (
        batch[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(batch), _QUERY_BATCH_SIZE)
    )
    selected = pa.array(
        [
            pivots
            for chunk in chunks
            for pivots in select_pivots(_get_embeddings(chunk))
        ],
        pa.list_(pa.int16()),
    )
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "pivots": selected,
    }


def _compute_prefixes(pivots: Pivots, vectors: Ragged) -> list[np.ndarray]:
    return list(pivots.prefixes(vectors))


def _route_queries(
    pivots: Pivots,
    file_count: int,
    vectors_per_pivot: np.ndarray,
    k: int,
    queries: Ragged,
) -> list[np.ndarray]:
    """Return each query's ``file_count`` nearest pivots, plus as many more as needed to guarantee ``k`` other vectors."""
    permutations = pivots.permutations(queries)
    cumulative_counts = (
        vectors_per_pivot[permutations].cumsum(axis=1)
        * (queries.lengths == len(pivots.centre))[:, None]
    )
    return [
        permutation[: max(file_count, cutoff + 1)].copy()
        for permutation, cutoff in zip(
            permutations, (cumulative_counts <= k).sum(axis=1)
        )
    ]


def _brute_force_search(entries: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    probes = queries.withColumns({"pivot": F.lit(0), "floor": F.lit(-math.inf)})
    return _select_top_k(
        _search_postings(
            entries.withColumn("pivot", F.lit(0)),
            probes,
            k,
            _score_by_inner_product,
            first_batch=k,
        ),
        k,
    )


def _search_postings(
    postings: DataFrame, probes: DataFrame, k: int, rank: _Ranker, first_batch: int
) -> DataFrame:
    """For each probe of a ``pivot``, return the top vectors scoring at least ``floor`` in each posting list slice."""
    postings, probes = (
        rows.withColumn("dimension", F.size("embedding"))
        for rows in (postings, probes.drop("pivots"))
    )
    combined = union_all(
        [
            postings.withColumn("posted", F.lit(1)),
            probes.withColumn("visiting", F.lit(1)),
        ]
    )
    list_sizes = combined.groupBy(*_POSTING_LIST_KEY).agg(
        *(F.count(name).alias(name) for name in ("posted", "visiting"))
    )
    split_counts = {
        "slices": F.ceil(F.col("posted") / SLICE_ROWS),
        "blocks": F.ceil(F.col("visiting") / BLOCK_ROWS),
    }
    pair_count = F.col("posted") * F.col("visiting")
    list_stats = save(
        list_sizes.where(pair_count > 0).withColumns(split_counts),
        pairs=F.zeroifnull(F.sum(pair_count)),
    )
    # Tiles are small but compute-heavy, so they must not be coalesced into a few tasks.
    cores = postings.sparkSession.sparkContext.defaultParallelism
    task_count = min(cores + list_stats.metrics["pairs"] // _PAIRS_PER_TASK, 64 * cores)

    def group_by_tile(rows: DataFrame, hash_col: str, replicate_col: str):
        tile_columns = {
            hash_col: F.pmod(F.hash("vec_id"), f"{hash_col}s"),
            replicate_col: F.expr(f"explode(sequence(0, {replicate_col}s - 1))"),
        }
        tile_key = [*_POSTING_LIST_KEY, "slice", "block"]
        tiled_rows = (
            rows.join(list_stats.rows, _POSTING_LIST_KEY)
            .withColumns(tile_columns)
            .drop("posted", "visiting", *split_counts)
        )
        return tiled_rows.repartition(task_count, *tile_key).groupBy(*tile_key)

    def search_tile(query_block: pa.Table, file: pa.Table) -> pa.Table:
        chunks = (
            query_block[start : start + _QUERY_BATCH_SIZE]
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
        )
        results = (
            _search_posting_list(chunk, file, k, rank, first_batch)
            for chunk in chunks
            if len(file)
        )
        return pa.concat_tables([_RESULT_SCHEMA.empty_table(), *results])

    tiles = group_by_tile(probes, "block", "slice").cogroup(
        group_by_tile(postings, "slice", "block")
    )
    return tiles.applyInArrow(search_tile, "query_id LONG, vec_id LONG, score DOUBLE")


def _search_posting_list(
    queries: pa.Table, file: pa.Table, k: int, rank: _Ranker, first_batch: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = file["vec_id"].to_numpy()
    priorities = np.where(query_ids[:, None] == vec_ids, -np.inf, rank(queries, file))
    matrices = (
        to_dense_matrix(_get_embeddings(table), file["dimension"][0].as_py())
        for table in (queries, file)
    )
    query_indices, vec_indices, scores = rerank_candidates(
        priorities, *matrices, queries["floor"].to_numpy(), k, first_batch
    )
    return pa.table(
        [query_ids[query_indices], vec_ids[vec_indices], scores], _RESULT_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query. Uses dense ranks, as rounding may yield the same match from two posting lists."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _by_footrule(pivots: Pivots, queries: pa.Table, file: pa.Table) -> np.ndarray:
    return pivots.promise(
        _get_embeddings(queries),
        _get_embeddings(file),
        _column_to_matrix(file, "pivots"),
        file["pivot"][0].as_py(),
    )


def _score_by_inner_product(queries: pa.Table, file: pa.Table) -> np.ndarray:
    return np.nan_to_num(
        _column_to_matrix(queries, "embedding").astype(float)
        @ _column_to_matrix(file, "embedding").T
    )


def _get_embeddings(rows: pa.Table | pa.RecordBatch) -> Ragged:
    return Ragged.from_arrow(rows["embedding"])


def _column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return Ragged.from_arrow(table[column]).values.reshape(len(table), -1)

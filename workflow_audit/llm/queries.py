"""Queries that run each corpus operator on a full table, read from a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.llm import filter_audit, mixing, neighbours
from workflow_audit.llm.decontamination import find_contamination
from workflow_audit.llm.jaccard_join import jaccard_join
from workflow_audit.llm.language_id import fit_language_model, identify_languages
from workflow_audit.llm.passage_dedup import remove_repeated_passages
from workflow_audit.llm.quality import fit_quality_model, score_quality
from workflow_audit.llm.secret_scan import BASE_RULES, find_secrets
from workflow_audit.llm.token_store import read_tokens, write_tokens
from workflow_audit.llm.toxicity import fit_toxicity_model, score_toxicity
from workflow_audit.session import create_scratch_dir

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that each document shares with earlier documents."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        shingle_words=4,
        similarity=0.85,
        count_links=False,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 by inner product, for each query vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams of benchmark items, and return a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum.

    If ``token_dir`` is not set, the files go to a scratch directory that lasts for the lifetime of the application.
    """
    token_dir = token_dir or create_scratch_dir(spark, "tokens")
    store_tokens(read_table(spark, data_dir, "documents"), token_dir)
    return read_token_summary(spark, token_dir)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest for the base kinds and spans for all kinds."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of five filters removes in all 120 orderings, and the labelled documents dropped."""
    filters = {
        "A": filter_audit.has_fewer_words(50),
        "B": filter_audit.has_few_distinct_words(percent=65),
        "C": filter_audit.has_many_capitals(percent=5),
        "D": filter_audit.contains_any_char("#$%&*|"),
        "E": filter_audit.DUPLICATE_TEXT_FILTER,
    }
    is_good = (F.col("quality") == 1).alias("good")
    is_toxic = (F.col("toxic") == 1).alias("toxic")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_good, is_toxic)
    return filter_audit.audit_filters(
        read_table(spark, data_dir, "documents"), filters, F.col("source"), labels
    )


def store_tokens(
    docs: DataFrame, token_dir: str, tokenizer_dir: str | None = None
) -> None:
    """Write token files with the tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, token_dir, tokenizer_file, END_ID, by_word=True)


def read_token_summary(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    tokens = read_tokens(spark, token_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether a row is in the given fold, assigned by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""From raw documents to token files: filter by quality, drop near duplicates, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py TABLE_DIR OUTPUT_DIR

``TABLE_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the
previous one, and all but the last preserve the input columns, regardless of their names. Texts are never truncated,
all columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.llm import mixing, queries
from workflow_audit.llm.decontamination import drop_contaminated
from workflow_audit.llm.jaccard_join import drop_near_duplicates
from workflow_audit.llm.quality import drop_low_quality, fit_quality_model
from workflow_audit.session import create_session, create_scratch_dir
from workflow_audit.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents, then drop the rows it rejects and texts with no words.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID from each cluster of exact or near duplicates.

    Documents match at a Jaccard similarity of at least 0.8 over five-word shingles. Null texts and texts with no words
    never match, so they are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null texts are kept.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its ID, so that each source reaches its target share.

    A null source is treated as a separate source. Null texts and texts with no words do not count towards a share and
    are never sampled.
    """
    return mixing.mix(
        docs,
        mixing.round_robin_weights(queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_EPOCHS,
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: Folder | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and read back each row's location and checksum."""
    output = output or Folder(spark, create_scratch_dir(spark, "tokens"))
    return queries.read_token_summary(
        spark,
        _materialize_stage(output, "token_files", partial(queries.store_tokens, docs)),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, materializing each as Parquet, and return the output of the final stage.

    Stage outputs and ``token_files`` are written to ``output_dir``, or by default to a scratch directory that lasts as
    long as the application. Each output is committed only once complete and is never recomputed. Reuse the same
    directory to resume an interrupted job, and use a new one for different input documents.
    """
    output = Folder(spark, output_dir or create_scratch_dir(spark, "pipeline"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is encode_tokens:
            stage = partial(stage, output=output)
        docs = spark.read.parquet(
            _materialize_stage(output, name, partial(_write_stage, stage, docs, sf_dir))
        )
    return docs


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


def _materialize_stage(
    output: Folder, name: str, write_fn: Callable[[str], object]
) -> str:
    if not output.exists(name):
        staging_path = f"unfinished/{name}-{uuid.uuid4().hex}"
        write_fn(f"{output.path}/{staging_path}")
        output.move(staging_path, name)
    return f"{output.path}/{name}"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("table_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    written = run(
        create_session("corpus-pipeline"), arguments.table_dir, arguments.output_dir
    )
    print(f"Wrote {written.count()} documents to {arguments.output_dir}/token_files")

"""Read and write a corpus as a single token id stream stored in a directory of compressed files (``token_file``).

Texts are range-partitioned by ``doc_id``. Each task tokenizes its partition and writes size-bounded files, each with
a frequency table built from all of its tokens. Spark then writes the manifest, a Parquet table listing the files in
order with the offset of their first token. Only files in the manifest are read, so orphan files from failed or
retried tasks are ignored. Executors access the directory through PyArrow filesystems.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.token_file import TokenFile, write_token_file
from workflow_audit.llm.tokenizing import TextEncoder
from workflow_audit.llm.workers import prepare_workers, sanitize_text
from workflow_audit.operators import ordered
from workflow_audit.session import materialize, save
from workflow_audit.sources.folders import Folder

FILE_TOKENS = 2**24
# Approximate number of tokens per read split. Splits of the same file may be decoded by different tasks.
PART_TOKENS = 2**21
_PARTS_PER_TASK = 4

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "task LONG, sequence LONG, file STRING, n_documents LONG, n_tokens LONG, n_bytes LONG"


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    tokens_per_file: int = FILE_TOKENS,
) -> DataFrame:
    """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    Null text is treated as empty and produces only ``end_id``. Texts are never truncated, and a document is never
    split across files. All rows are written, including duplicates. Ties are broken by text hash, and null ids sort
    last. Empty input produces an empty manifest.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the machine that submits the job.
        by_word: Encode each distinct word once; see ``TextEncoder``.
        tokens_per_file: Flush a file after the batch that brings it to this many tokens. Bounds task memory usage.

    Raises:
        FileExistsError: If ``output_dir`` already contains a manifest.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, output_dir)
    if target.exists(_MANIFEST):
        raise FileExistsError(f"{output_dir} already holds tokens.")
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as json_file:
        encoder = spark.sparkContext.broadcast(
            TextEncoder(json_file.read(), end_id, by_word)
        )
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, token_batches, sequence = [], [], 0
        for batch in batches:
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_batches.append(encoder.value.encode(batch["text"]))
            if sum(len(ids.values) for ids in token_batches) >= tokens_per_file:
                yield _write_file(
                    uri, sequence, pa.concat_arrays(doc_ids), token_batches
                )
                doc_ids, token_batches, sequence = [], [], sequence + 1
        if token_batches:
            yield _write_file(uri, sequence, pa.concat_arrays(doc_ids), token_batches)

    # The source partition id is the final tiebreaker, so even exact duplicates can be spread across partitions.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).withColumns(
        tiebreakers
    )
    files = materialize(
        texts.orderBy(F.asc_nulls_last("doc_id"), *tiebreakers).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    manifest = ordered.with_running_aggregates(
        files,
        [],
        ["task", "sequence"],
        start=ordered.agg_preceding(F.sum, F.col("n_tokens")),
    )
    return save(manifest.drop("task", "sequence"), f"{target.path}/{_MANIFEST}").rows


def read_tokens(spark: SparkSession, input_dir: str, packed: bool = False) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Each task decodes only the blocks
    needed for its splits. A checksum mismatch fails the job.
    """
    prepare_workers(spark)
    source = Folder(spark, input_dir)
    uri = source.uri
    split_size = PART_TOKENS
    manifest = spark.read.parquet(f"{source.path}/{_MANIFEST}")
    offsets = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(split_size))
    splits = manifest.select("file", "start", F.explode(offsets).alias("offset"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{split['file']}") as input_file:
                file = TokenFile(input_file)
                start_doc, end_doc = np.searchsorted(
                    file.bounds[:-1], [split["offset"], split["offset"] + split_size]
                )
                if start_doc < end_doc:
                    yield _read_documents(
                        file, start_doc, end_doc, split["start"], packed
                    )

    num_partitions = max(
        splits.count() // _PARTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id LONG, start LONG, n_tokens LONG, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return splits.repartition(num_partitions).mapInArrow(read_splits, schema)


def _write_file(
    uri: str, sequence: int, doc_ids: pa.Array, token_batches: list[Ragged]
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:07d}-{sequence:04d}-{uuid.uuid4().hex}.rans"
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        write_token_file(file, doc_ids, token_batches)
        file_stats = {
            "n_tokens": sum(len(ids.values) for ids in token_batches),
            "n_bytes": file.tell(),
        }
    return pa.RecordBatch.from_pylist(
        [
            {
                "task": partition_id,
                "sequence": sequence,
                "file": file_name,
                "n_documents": len(doc_ids),
            }
            | file_stats
        ]
    )


def _read_documents(
    file: TokenFile, start_doc: int, end_doc: int, file_start: int, packed: bool
) -> pa.RecordBatch:
    bounds = file.bounds[start_doc : end_doc + 1]
    ids = Ragged(file.tokens(bounds[0], bounds[-1]), bounds - bounds[0])
    if packed:
        buffers = [
            None,
            pa.py_buffer(4 * ids.bounds),
            pa.py_buffer(ids.values.astype("<u4", copy=False)),
        ]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(
            pa.binary()
        )
    else:
        token_ids = ids.holding(ids.values.view(np.int32)).to_arrow()
    columns = [
        file.doc_ids[start_doc:end_doc],
        file_start + bounds[:-1],
        ids.lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

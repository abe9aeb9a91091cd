"""Read a directory tree of checkouts as rows of ``repo_full_name``, ``file_path`` and ``content``.

Spark's file sources skip names that start with a dot or an underscore, which excludes all of ``.github``. Instead, the
executors list the tree breadth-first, repartitioning the directories at each level, so even a monorepo is listed and
read in parallel by all tasks. Paths are range-partitioned and sorted, because file systems access adjacent files much
faster than files scattered across the tree.

Symbolic links are not followed because checkouts are untrusted content.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL
from workflow_audit.operators.keyed import lookup_join, union_all
from workflow_audit.operators.repos import count_repos_per_folder
from workflow_audit.session import save
from workflow_audit.sources.folders import Folder

# Each task also creates a Parquet file, which costs as much as reading a few thousand small files.
_PATHS_PER_TASK = 20_000
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 32 * 2**20

# Non-retryable errors. Any other error fails the task, which Spark then retries.
_PERMANENT_ERRORS = (PermissionError, FileNotFoundError)


class CheckoutTree(NamedTuple):
    """The contents of a checkout tree. Every entry except traversed directories is in ``files`` or ``skipped``.

    Attributes:
        repos: The repositories that have a checkout, even an empty one.
        files: The files in those checkouts. Content is null if a file cannot be read as UTF-8.
        skipped: A ``path`` and a ``reason``: link, bad_name (not UTF-8), special (e.g. a pipe), unlisted (an unreadable
            or missing directory), stray (a file outside any checkout), unknown_folder or ambiguous_folder.
    """

    repos: DataFrame
    files: DataFrame
    skipped: DataFrame


def read(
    spark: SparkSession, root: str, flat_layout_repos: DataFrame | None = None
) -> CheckoutTree:
    """Read a tree laid out as owner/repo/path, or as owner_repo/path if ``flat_layout_repos`` lists candidate repos."""
    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    uri = Folder(spark, root).uri
    repo_depth = 2 if flat_layout_repos is None else 1
    entries, entry_count = _walk(spark, uri)

    entries = entries.withColumn("folder", F.substring_index("path", "/", repo_depth))
    if flat_layout_repos is None:
        entries = entries.withColumns(
            {REPO_COL: F.col("folder"), "sharing_repos": F.lit(1)}
        )
    else:
        by_folder = count_repos_per_folder(flat_layout_repos).groupBy(
            F.col("checkout_folder").alias("folder"), "sharing_repos"
        )
        entries = lookup_join(
            entries, by_folder.agg(F.min(REPO_COL).alias(REPO_COL)), "folder"
        )

    kind, depth = F.col("kind"), F.col("depth")
    layout_error = first_matching_case(
        stray=depth <= repo_depth,
        unknown_folder=F.isnull("sharing_repos"),
        ambiguous_folder=F.col("sharing_repos") > 1,
    )
    leaves = entries.where(kind != "folder").withColumn(
        "reason", F.when(kind != "file", kind).otherwise(layout_error)
    )
    file_path = F.substr("path", F.length("folder") + 2).alias("file_path")
    files = _dealt_out(
        leaves.where(F.isnull("reason")).select("path", REPO_COL, file_path),
        entry_count,
    )
    loaded_files = files.mapInArrow(
        partial(_load_contents, uri), f"{files.schema.toDDL()}, content BINARY"
    )
    return CheckoutTree(
        entries.where(
            (kind == "folder") & (depth == repo_depth) & (F.col("sharing_repos") == 1)
        ).select(REPO_COL),
        loaded_files.withColumn(
            "content", F.try_validate_utf8(F.col("content").cast("string"))
        ).drop("path"),
        leaves.where(F.isnotnull("reason")).select("path", "reason"),
    )


def _walk(spark: SparkSession, uri: str) -> tuple[DataFrame, int]:
    """List the tree breadth-first. Return each entry's ``path``, ``kind`` and ``depth``, and the total entry count."""
    dirs = spark.range(1).select(F.lit("").alias("path"))
    dir_count = 1
    levels = []
    while dir_count:
        entries = _dealt_out(dirs, dir_count).mapInArrow(
            partial(_list_directories, uri), "path STRING, kind STRING"
        )
        is_dir = F.col("kind") == "folder"
        levels.append(
            save(
                entries.withColumn("depth", F.lit(len(levels) + 1)),
                folders=F.count_if(is_dir),
            )
        )
        dirs = levels[-1].rows.where(is_dir)
        dir_count = levels[-1].metrics["folders"]
    return union_all(level.rows for level in levels), sum(
        level.row_count for level in levels
    )


def _dealt_out(paths: DataFrame, count: int) -> DataFrame:
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(count, parallelism), count // _PATHS_PER_TASK, 1)
    return paths.repartitionByRange(num_partitions, "path").sortWithinPartitions("path")


def _list_directories(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage, root = fs.FileSystem.from_uri(uri)
    list_dir = (
        _list_local_entries
        if isinstance(storage, fs.LocalFileSystem)
        else partial(_list_storage_entries, storage)
    )

    def iter_entries() -> Iterator[dict[str, str]]:
        for folder in (
            path for batch in batches for path in batch.column("path").to_pylist()
        ):
            try:
                for name, kind in list_dir(f"{root}/{folder}"):
                    yield {"path": f"{folder}/{name}" if folder else name, "kind": kind}
            except _PERMANENT_ERRORS:
                if not folder:
                    raise
                yield {"path": folder, "kind": "unlisted"}

    entries = iter_entries()
    while chunk := list(islice(entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(chunk)


def _list_local_entries(folder: str) -> Iterator[tuple[str, str]]:
    """List a directory on a mounted file system, the only kind that has symlinks, pipes and non-UTF-8 names."""
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            name = entry.name.decode(errors="replace")
            if name.encode() != entry.name:
                yield name, "bad_name"
            elif entry.is_symlink():
                yield name, "link"
            else:
                yield name, (
                    "folder"
                    if entry.is_dir()
                    else "file" if entry.is_file() else "special"
                )


def _list_storage_entries(
    storage: fs.FileSystem, folder: str
) -> Iterator[tuple[str, str]]:
    kind_by_file_type = {fs.FileType.Directory: "folder", fs.FileType.File: "file"}
    for entry in storage.get_file_info(fs.FileSelector(folder)):
        yield entry.base_name, kind_by_file_type.get(entry.type, "special")


def _load_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch.column("path").to_pylist(), start=1):
            contents.append(read_file_bytes(storage, f"{root}/{path}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_file_bytes(storage: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing or access is denied. Transient storage errors propagate."""
    is_local = isinstance(storage, fs.LocalFileSystem)
    try:
        with (
            open(path.encode(), "rb", buffering=0)
            if is_local
            else storage.open_input_file(path)
        ) as file:
            return file.read()
    except _PERMANENT_ERRORS:
        return None

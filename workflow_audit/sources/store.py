"""The audit's table store: immutable Parquet directories and a manifest that tracks which ones are current.

Parquet cannot be updated in place, and an interrupted overwrite destroys the directory. Every write therefore goes
to a new directory, which becomes visible only once a new manifest references it. Upserts are merge-on-read: only the
incoming batch is written, and reads filter out superseded rows. Small batches are compacted as they accumulate (see
``parts``). Directories that the manifest no longer references are left to the owner's retention policy.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.operators.keyed import (
    earliest_by_key,
    latest_by_key,
    require_unique,
)
from workflow_audit.session import (
    WriteResult,
    create_empty_df,
    save,
    create_scratch_dir,
)
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.parts import Part, select_parts_to_compact, parts_overlap

MAX_PARTS = 16
MAX_COMMIT_ATTEMPTS = 5
_COMMIT_LOCK = threading.Lock()
_BUCKET_COLUMN = "bucket"
_BATCH_NAME_LENGTH = 32


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    Attributes:
        columns: Column names and SQL types, in schema order.
        key: The primary key columns.
        stage: The command that populates the table, reported when a downstream stage finds it missing.
        replaced_by: The columns that an upsert matches on, if coarser than the primary key.
        buckets: The number of hash buckets per batch, based on the upsert columns. A commit compacts at most a
            quarter of the buckets. Must not change once the table contains data.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    stage: str
    replaced_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def scope(self) -> tuple[str, ...]:
        return self.replaced_by or self.key

    @property
    def schema(self) -> str:
        return _to_ddl(self.columns)


class Store:
    """Tables under one root directory. Each table should have one writer at a time; writes never disrupt readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/manifests")
        self._pending: dict[str, dict] | None = None
        self._last_seen: tuple[int, dict[str, dict]] = 0, {"tables": {}, "notes": {}}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def reopened(self) -> Store:
        """Return a new handle to the same store, for a thread that commits independently."""
        return Store(self.spark, self.root)

    def table_names(self) -> list[str]:
        """Return the names of all declared or written tables."""
        return sorted(self._newest_manifest()[1]["tables"])

    def is_loaded(self, table: Table) -> bool:
        """Return whether the table has been written, even with zero rows. Declaring it does not count."""
        return bool(self._entry(table)["parts"])

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._read(table, self._entry(table)["parts"])

    def declare(self, table: Table) -> None:
        """Create the table if it does not exist and add any missing columns, without rewriting data."""
        self._set_parts(table, self._entry(table)["parts"])

    def unload(self, table: Table) -> None:
        """Mark the table as never written, so that consumers are told which stage to run."""
        if self.is_loaded(table):
            self._set_parts(table, [])

    def replace(
        self, table: Table, rows: DataFrame, check_key: bool = False, **metrics: Column
    ) -> WriteResult:
        """Overwrite the table with ``rows``."""
        parts, result = self._write_rows(
            table, _cast_to_schema(table, rows), check_key, metrics
        )
        self._set_parts(table, parts)
        return result

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows whose keys are known to be new."""
        parts, result = self._write_rows(
            table, _cast_to_schema(table, rows), False, metrics
        )
        self._add_parts(table, parts)
        return result

    def insert_missing(
        self, table: Table, rows: DataFrame, order: Sequence[Column | str] = ()
    ) -> WriteResult:
        """Insert the first row by ``order`` for each new key, breaking ties by the smallest column values.

        Existing rows are unchanged. Key comparison is null-safe.
        """
        batch_df = earliest_by_key(
            _cast_to_schema(table, rows, order), table.key, ["_order", *table.columns]
        )
        if self.is_loaded(table):
            batch_df = batch_df.alias("new").join(
                self.read(table).alias("old"),
                _null_safe_equal_conditions(table.key),
                "anti",
            )
        return self.append(table, batch_df)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        check_key: bool = False,
        order: Sequence[Column | str] = (),
    ) -> WriteResult:
        """Fully replace existing rows that match by key, and insert the rest.

        The batch is deduplicated to the last row per key by ``order``, breaking ties by the largest column values.
        With ``check_key``, duplicate keys raise an error instead. ``replacing`` lists all keys to replace, including
        those in ``rows``; a listed key without a new row is deleted.
        """
        if not check_key:
            rows = latest_by_key(
                _cast_to_schema(table, rows, order),
                table.key,
                ["_order", *table.columns],
            )
        parts, result = self._write_rows(
            table, _cast_to_schema(table, rows), check_key, {}
        )
        if self.is_loaded(table) and replacing is None:
            parts = [part | {"replaces": part["rows"]} for part in parts]
        elif self.is_loaded(table):
            parts = self._clearing(table, parts, replacing)
        self._add_parts(table, parts)
        return result

    def new_folder(self, prefix: str) -> str:
        """Return a unique path in the store for non-table output."""
        return f"{self.root}/{prefix}/{uuid.uuid4().hex}"

    def note(self, name: str) -> Any:
        """Return a small metadata value committed alongside the tables, or None if it is not set."""
        return self._get("notes", name)

    def set_note(self, name: str, value: Any) -> None:
        self._set("notes", name, value)

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on failure. Nested blocks join the outer transaction."""
        if self._pending is not None:
            yield
            return
        self._pending = {"tables": {}, "notes": {}}
        try:
            yield
            self._commit(self._pending)
        finally:
            self._pending = None

    def _read(self, table: Table, parts: list[Part]) -> DataFrame:
        rows = self._scan(table, parts, "rows")
        if not all(
            any(kind in part for part in parts) for kind in ("rows", "replaces")
        ):
            return rows
        batches_oldest_first = F.split(
            F.lit(" ".join(dict.fromkeys(map(_batch_name, parts)))), " "
        )
        batch_name = F.substring_index(
            "_metadata.file_path", f"/{table.name}/", -1
        ).substr(1, _BATCH_NAME_LENGTH)
        batch_seq = F.array_position(batches_oldest_first, batch_name).alias("_age")
        tombstones = self._scan(table, parts, "replaces").select(
            *table.scope, batch_seq
        )
        is_superseded = [
            *_null_safe_equal_conditions(table.scope),
            F.col("old._age") < F.col("new._age"),
        ]
        return (
            rows.select("*", batch_seq)
            .alias("old")
            .join(tombstones.alias("new"), is_superseded, "anti")
            .drop("_age")
        )

    def _scan(self, table: Table, parts: list[Part], kind: str) -> DataFrame:
        schema = _to_ddl(self._entry(table)["columns"])
        if paths := [f"{self.root}/{part[kind]}" for part in parts if kind in part]:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_empty_df(self.spark, schema)

    def _write_rows(
        self, table: Table, rows: DataFrame, check_key: bool, metrics: dict
    ) -> tuple[list[Part], WriteResult]:
        parts, result = self._write(
            table,
            rows,
            self.new_folder(table.name).removeprefix(f"{self.root}/"),
            metrics,
        )
        if check_key:
            require_unique(result.rows, table.key, table.name)
        return parts, result

    def _write(
        self, table: Table, rows: DataFrame, folder: str, metrics: dict
    ) -> tuple[list[Part], WriteResult]:
        """Write a batch and return its parts and write result. There is always at least one part, possibly empty."""
        if not table.buckets:
            result = save(rows, f"{self.root}/{folder}", **metrics)
            return [{"rows": folder, "size": result.row_count}], result
        bucketed_df = rows.withColumn(
            _BUCKET_COLUMN, F.pmod(F.xxhash64(*table.scope), table.buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        bucket_sizes = F.array(
            *(
                F.count_if(F.col(_BUCKET_COLUMN) == bucket)
                for bucket in range(table.buckets)
            )
        )
        result = save(
            bucketed_df,
            f"{self.root}/{folder}",
            partition_by=_BUCKET_COLUMN,
            sizes=bucket_sizes,
            **metrics,
        )
        nonempty_buckets = [
            (bucket, size)
            for bucket, size in enumerate(result.metrics.pop("sizes"))
            if size
        ]
        parts = [
            {
                "rows": f"{folder}/{_BUCKET_COLUMN}={bucket}",
                "bucket": bucket,
                "size": size,
            }
            for bucket, size in nonempty_buckets
        ]
        return parts or [{"rows": folder, "bucket": 0, "size": 0}], result._replace(
            rows=result.rows.drop(_BUCKET_COLUMN)
        )

    def _clearing(self, table: Table, parts: list[Part], keys: DataFrame) -> list[Part]:
        """Write tombstones for ``keys`` and attach them to the batch's parts, superseding all older matching rows."""
        typed_keys = keys.select(
            *(F.col(name).cast(table.columns[name]) for name in table.scope)
        )
        parts_by_bucket = {part.get("bucket"): part for part in parts}
        for tombstone_part in self._write(
            table, typed_keys, f"{table.name}/{_batch_name(parts[0])}-replaces", {}
        )[0]:
            if tombstone_part["size"]:
                folder, part = tombstone_part.pop("rows"), parts_by_bucket.get(
                    tombstone_part.get("bucket"), {"size": 0}
                )
                overrides = {
                    "replaces": folder,
                    "size": part["size"] + tombstone_part["size"],
                }
                parts_by_bucket[tombstone_part.get("bucket")] = (
                    tombstone_part | part | overrides
                )
        return list(parts_by_bucket.values())

    def _add_parts(self, table: Table, new: list[Part]) -> None:
        existing_parts = self._entry(table)["parts"]
        parts = [
            *existing_parts,
            *(part for part in new if part["size"] or not existing_parts),
        ]
        if parts_to_compact := select_parts_to_compact(
            parts, MAX_PARTS, max_buckets=max(table.buckets // 4, 1)
        ):
            parts = [part for part in parts if part not in parts_to_compact]
            compacted_parts = self._write_rows(
                table, self._read(table, parts_to_compact), False, {}
            )[0]
            if tombstone_parts := [
                part
                for part in parts_to_compact
                if "replaces" in part
                and any(parts_overlap(part, other) for other in parts)
            ]:
                compacted_parts = self._clearing(
                    table,
                    compacted_parts,
                    self._scan(table, tombstone_parts, "replaces")[
                        table.scope
                    ].distinct(),
                )
            parts += compacted_parts
        self._set_parts(table, parts)

    def _entry(self, table: Table) -> dict:
        return self._get("tables", table.name) or {
            "columns": table.columns,
            "parts": [],
        }

    def _set_parts(self, table: Table, parts: list[Part]) -> None:
        self._set(
            "tables",
            table.name,
            {"columns": table.columns | self._entry(table)["columns"], "parts": parts},
        )

    def _get(self, section: str, name: str) -> Any:
        if self._pending and name in self._pending[section]:
            return self._pending[section][name]
        return self._newest_manifest()[1][section].get(name)

    def _set(self, section: str, name: str, value: Any) -> None:
        with self.atomic():
            self._pending[section][name] = value

    def _newest_manifest(self) -> tuple[int, dict[str, dict]]:
        """Return the latest version number and its manifest.

        Versions are consecutive, so after the initial listing it is enough to check whether the next one exists.
        """
        cached = self._last_seen
        version = cached[0] or int(
            (self._manifests.last_name("*.json") or "0").removesuffix(".json")
        )
        while self._manifests.exists(_manifest_name(version + 1)):
            version += 1
        if version != cached[0]:
            self._last_seen = cached = version, json.loads(
                self._manifests.read_text(_manifest_name(version))
            )
        return cached

    def _commit(self, changes: dict[str, dict]) -> None:
        for _ in range(MAX_COMMIT_ATTEMPTS):
            with _COMMIT_LOCK:
                version, current = self._newest_manifest()
                merged = {
                    section: current[section] | changes[section] for section in current
                }
                content = json.dumps(merged).encode()
                if merged == current or self._manifests.publish(
                    _manifest_name(version + 1), content
                ):
                    return
        raise RuntimeError(
            f"Could not commit to {self.root}: other writers kept getting there first."
        )


def _cast_to_schema(
    table: Table, rows: DataFrame, order: Sequence[Column | str] | None = None
) -> DataFrame:
    """Select and cast the table's columns, adding an ``_order`` sort key if ``order`` is given."""
    cast_exprs = [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
    ]
    if order is None:
        return rows.selectExpr(*cast_exprs)
    return rows.withColumn("_order", F.struct(*order)).selectExpr(*cast_exprs, "_order")


def _null_safe_equal_conditions(columns: Sequence[str]) -> list[Column]:
    return [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in columns]


def _batch_name(part: Part) -> str:
    return (part.get("rows") or part["replaces"]).split("/")[1][:_BATCH_NAME_LENGTH]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())

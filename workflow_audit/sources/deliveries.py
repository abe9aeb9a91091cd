"""An append-only directory of Parquet files, written in batches called deliveries.

Each delivery is staged and then moved in as a subdirectory, so readers and streams never see a partial write. Landed
files are immutable. A *redelivery* replaces earlier rows by publishing a cumulative manifest of replacements
(``_ReplacementRecord``). Readers apply the latest manifest (merge-on-read): they skip *retired* deliveries, which have
no live rows left, and filter out the remaining replaced rows in the scan task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.operators import prefilter
from workflow_audit.session import WriteResult, materialize, create_empty_df, save
from workflow_audit.sources.folders import Folder

# The name of a row's delivery. A file added to the directory externally counts as its own delivery, so file names must
# never be reused, as with Spark's file stream source.
ORIGIN_COLUMN = "delivery"
WRITTEN_AT_COLUMN = "written_at"

_ADDS, _REPLACES = "delivery", "redelivery"
_SUMMARY_FILE = "summary.json"


class _ReplacementRecord(NamedTuple):
    """A versioned manifest: the table of replaced ``keys`` and origins, its broadcast size, and the retired origins."""

    number: int = 0
    keys: str | None = None
    key_bytes: int = 0
    retired: Sequence[str] = ()


@dataclass(frozen=True)
class Deliveries:
    """A single-writer dataset in the file or directory ``root/name``. Manifests are stored in ``root/replaced``."""

    spark: SparkSession
    root: str
    name: str

    def exists(self) -> bool:
        return Folder(self.spark, self.root).exists(self.name)

    def count(self) -> int:
        """Return the number of deliveries that only appended rows."""
        return len(self._folder.names(f"{_ADDS}-*"))

    def read(self, schema: str) -> DataFrame:
        """Read the live rows, i.e. those that no later delivery has replaced."""
        return self.read_with_origin(schema).drop(ORIGIN_COLUMN, WRITTEN_AT_COLUMN)

    def read_if_any(self, schema: str) -> DataFrame:
        return (
            self.read(schema) if self.exists() else create_empty_df(self.spark, schema)
        )

    def read_with_origin(self, schema: str) -> DataFrame:
        """Read the live rows with ``ORIGIN_COLUMN`` and ``WRITTEN_AT_COLUMN``. Filters on those columns prune files."""
        manifest = self._note()
        rows = self._unretired(schema, manifest)
        return (
            prefilter.exclude_keys(
                rows, self._replaced_keys(manifest), manifest.key_bytes
            )
            if manifest.keys
            else rows
        )

    def read_all_copies(self, schema: str) -> DataFrame:
        """Read all stored rows, including replaced ones, with their origin and file modification time."""
        rows = self.spark.read.schema(schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )
        relative_path = F.substring_index("_metadata.file_path", f"/{self.name}/", -1)
        delivery_pattern = rf"\A((?:{_ADDS}|{_REPLACES}-[0-9]+)-[0-9a-f]{{32}})/.*"
        origin = F.regexp_replace(relative_path, delivery_pattern, "$1")
        return rows.withColumns(
            {
                ORIGIN_COLUMN: origin,
                WRITTEN_AT_COLUMN: F.col("_metadata.file_modification_time"),
            }
        )

    def add(
        self, rows: DataFrame, replacing: DataFrame | None = None, **metrics: Column
    ) -> WriteResult:
        """Write rows as a new delivery, atomically replacing all earlier rows whose key is in ``replacing``.

        The dataset is compacted once the replaced keys grow too large to broadcast on every read.
        """
        if Folder(self.spark, self.root).is_file(self.name):
            raise NotADirectoryError(
                f"{self.root}/{self.name} is a single file. Put it into a folder of that name."
            )
        manifest = (
            self._note_after(replacing)
            if replacing is not None and self.exists()
            else None
        )
        result = self._deliver(rows, manifest, **metrics)
        if manifest and not prefilter.fits_broadcast(manifest.key_bytes):
            self.compact(rows.schema.toDDL())
        return result

    def compact(self, schema: str) -> int:
        """Rewrite the live rows of partially replaced deliveries and retire those deliveries in the same commit.

        Other deliveries are not read. Returns the number of rows rewritten.
        """
        manifest = self._note()
        if not manifest.keys:
            return 0
        origins = collect_origins(self._replaced_keys(manifest))
        live_rows = (
            self.read_with_origin(schema)
            .where(F.col(ORIGIN_COLUMN).isin(origins))
            .drop(ORIGIN_COLUMN, WRITTEN_AT_COLUMN)
        )
        return self._deliver(
            live_rows,
            _ReplacementRecord(
                manifest.number + 1, retired=[*self._still_there(manifest), *origins]
            ),
        ).row_count

    def free(self) -> list[str]:
        """Delete the retired deliveries written by this run and return the paths of the remaining retired ones.

        Data written by other runs or programs is never deleted here; its owner is responsible for cleanup.
        """
        retired_names = map(unquote, self._still_there(self._note()))
        return [
            f"{self._folder.path}/{name}"
            for name in retired_names
            if not self._folder.remove_if_own(name)
        ]

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, f"{self.root}/{self.name}")

    def _deliver(
        self, rows: DataFrame, manifest: _ReplacementRecord | None, **metrics: Column
    ) -> WriteResult:
        delivery = f"{_ADDS if manifest is None else f'{_REPLACES}-{manifest.number:010d}'}-{uuid.uuid4().hex}"
        if manifest is not None:
            Folder(self.spark, f"{self.root}/replaced/{delivery}").publish(
                _SUMMARY_FILE, json.dumps(manifest).encode()
            )
        result = save(rows, f"{self.root}/incoming/{delivery}", **metrics)
        if manifest is not None and self._note().number >= manifest.number:
            raise RuntimeError(
                f"Another job replaced rows of {self._folder.path} meanwhile. Run this one again."
            )
        Folder(self.spark, self.root).move(
            f"incoming/{delivery}", f"{self.name}/{delivery}"
        )
        self._folder.claim(delivery)
        return result._replace(
            rows=self.spark.read.schema(rows.schema).parquet(
                f"{self._folder.path}/{delivery}"
            )
        )

    def _note(self) -> _ReplacementRecord:
        latest = self._folder.last_name(f"{_REPLACES}-*")
        if latest is None:
            return _ReplacementRecord()
        return _ReplacementRecord(
            *json.loads(
                Folder(self.spark, f"{self.root}/replaced/{latest}").read_text(
                    _SUMMARY_FILE
                )
            )
        )

    def _note_after(self, replacing: DataFrame) -> _ReplacementRecord:
        """Build the next manifest, with these keys replaced. Only the key columns of existing rows are read."""
        manifest = self._note()
        key_columns = replacing.columns
        stored_keys = materialize(
            self._unretired(replacing.schema.toDDL(), manifest)
            .drop(WRITTEN_AT_COLUMN)
            .distinct()
        )
        live_keys = stored_keys.join(replacing, key_columns, "anti")
        if manifest.keys:
            live_keys = live_keys.join(
                self._replaced_keys(manifest), stored_keys.columns, "anti"
            )
        live_keys = materialize(live_keys)
        to_retire = collect_origins(
            stored_keys.join(
                live_keys.select(ORIGIN_COLUMN).distinct(), ORIGIN_COLUMN, "anti"
            )
        )

        keys_dir = f"replaced/keys-{uuid.uuid4().hex}"
        replaced_keys = stored_keys.where(~F.col(ORIGIN_COLUMN).isin(to_retire)).join(
            live_keys, stored_keys.columns, "anti"
        )
        size = save(
            replaced_keys,
            f"{self.root}/{keys_dir}",
            size=prefilter.estimate_broadcast_bytes(stored_keys.columns),
        ).metrics["size"]
        return _ReplacementRecord(
            manifest.number + 1,
            keys_dir if size else None,
            size,
            [*self._still_there(manifest), *to_retire],
        )

    def _unretired(self, schema: str, manifest: _ReplacementRecord) -> DataFrame:
        rows = self.read_all_copies(schema)
        return (
            rows.where(~F.col(ORIGIN_COLUMN).isin(*manifest.retired))
            if manifest.retired
            else rows
        )

    def _replaced_keys(self, manifest: _ReplacementRecord) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{manifest.keys}")

    def _still_there(self, manifest: _ReplacementRecord) -> list[str]:
        return [
            origin
            for origin in manifest.retired
            if self._folder.exists(unquote(origin))
        ]


def collect_origins(rows: DataFrame) -> list[str]:
    """Collect the rows' distinct delivery names. The result is bounded by the number of files the driver has listed."""
    return sorted(
        origin for (origin,) in rows.select(ORIGIN_COLUMN).distinct().collect()
    )

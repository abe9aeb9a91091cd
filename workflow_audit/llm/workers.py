"""Utilities for distributing this package's code and small models to the Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workflow_audit.session import create_scratch_dir, apply_defaults
from workflow_audit.sources.folders import Folder

_PACKAGE = __name__.partition(".")[0]
_ARCHIVE = f"{_PACKAGE}.zip"
_UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the batch size and ship the package to the executors once per application."""
    context = apply_defaults(spark).sparkContext
    with _UPLOAD_LOCK:
        if any(path.endswith(_ARCHIVE) for path in context.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, files(_PACKAGE), _PACKAGE)
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        folder.publish(_ARCHIVE, buffer.getvalue())
        context.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def sanitize_text(text: Column | str = "text") -> Column:
    return F.make_valid_utf8(text).alias("text")


def map_text_column(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to Arrow batches of the ``text`` column, producing one value per document.

    ``func`` is broadcast, so each worker receives it only once.
    """
    prepare_workers(docs.sparkSession)
    broadcast_func = docs.sparkSession.sparkContext.broadcast(func)

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return broadcast_func.value(texts)

    return text_udf(sanitize_text())


def expand_document_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Select ``doc_id`` and expand the ``fields`` struct into top-level columns.

    Wrapping the struct in a generator prevents a downstream filter from evaluating it a second time.
    """
    return docs.select("doc_id", F.inline(F.array(fields)))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It returns a dict of columns with any number of rows.

    ``func`` is broadcast, so each worker receives it only once.
    """
    prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(broadcast_func.value(batch))

    return df.mapInArrow(process_batches, schema)


def struct_of(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

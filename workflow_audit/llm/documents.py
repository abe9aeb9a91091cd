"""Document keys for joining results computed on narrow tables back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.workers import sanitize_text

# Non-null join key that distinguishes different texts even if they share an ID. Documents with a null ID sort last.
DOC_KEY = ["doc_order", "text_hash"]
_NULL_ID_SORT_VALUE = 2**63 - 1


def doc_order() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_VALUE)).alias(
        "doc_order"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        doc_order(),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text(),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and the full row, nested in the struct ``doc`` to avoid column name collisions."""
    return docs.select(
        doc_order(), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc")
    )


def row_hash(docs: DataFrame, doc: Column) -> Column:
    """Hash all fields of ``doc``, a struct holding a row of ``docs``, regardless of their data types."""
    return F.xxhash64(
        *(
            expr
            for name in docs.columns
            for expr in (doc[name].isNull(), doc[name].cast("string"))
        )
    )

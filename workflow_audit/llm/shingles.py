"""Word shingle sets for documents or paragraphs, and Jaccard similarity thresholds for comparing them.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is represented by its 64-bit hash, and
each set is identified by a 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.llm.documents import DOC_KEY
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import Words, mix64
from workflow_audit.llm.workers import map_batches
from workflow_audit.operators.prefilter import bloom_prefilter

FINGERPRINT_COLUMNS = ["set_hash", "set_check"]
_SETS_SCHEMA = """
    doc_id LONG, doc_order LONG, text_hash LONG, first_word LONG, n_words LONG,
    size LONG, set_hash LONG, set_check LONG, hashes ARRAY<LONG>"""


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an integer ratio so rounding never drops a pair at the threshold."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError(
                f"A similarity must be above 0 and at most 1, not {similarity}."
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size_sum):
        """Check the threshold given the intersection size and summed set sizes, as scalars, arrays or columns."""
        return (
            overlap * (self.numerator + self.denominator) >= size_sum * self.numerator
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
        return F.ceil(size * self.numerator / self.denominator)


@dataclass(frozen=True)
class Shingling:
    """Extracts shingles of ``width`` consecutive words per document, or per line if ``by_paragraph`` is set."""

    width: int
    by_paragraph: bool = False

    def describe(
        self, texts: DataFrame, digest_fn: Callable[[Ragged], Ragged]
    ) -> DataFrame:
        """Return one row per text or paragraph with its position, shingle set ``size`` and fingerprint.

        The ``hashes`` column holds the result of applying ``digest_fn`` to the shingle set. For excerpts, an optional
        ``offset`` input column gives the starting word position within the source document.
        """
        return map_batches(texts, partial(self._describe, digest_fn), _SETS_SCHEMA)

    def with_shingles(self, fingerprints: DataFrame, texts: DataFrame) -> DataFrame:
        """Add ``shingles`` to a materialized table of distinct fingerprints, each with a source document's key."""
        shingle_sets = self.describe(
            bloom_prefilter(texts, fingerprints, DOC_KEY), _identity
        ).select(*FINGERPRINT_COLUMNS, "hashes")
        unique_sets = bloom_prefilter(
            shingle_sets, fingerprints, FINGERPRINT_COLUMNS
        ).dropDuplicates(FINGERPRINT_COLUMNS)
        return fingerprints.join(
            unique_sets.withColumnRenamed("hashes", "shingles"), FINGERPRINT_COLUMNS
        )

    def _describe(
        self, digest_fn: Callable[[Ragged], Ragged], batch: pa.RecordBatch
    ) -> dict:
        words = Words.split(pc.ascii_lower(batch["text"]))
        segments = words.by_line if self.by_paragraph else words.by_text
        row_indices = (
            words.by_text.owners[segments.bounds[:-1]]
            if self.by_paragraph
            else np.arange(len(batch))
        )
        shingle_sets = words.shingle_sets(segments, self.width)
        offsets = (
            batch["offset"].fill_null(0).to_numpy()[row_indices]
            if "offset" in batch.column_names
            else 0
        )
        return {
            name: batch[name].take(row_indices) for name in ("doc_id", *DOC_KEY)
        } | {
            "first_word": offsets
            + segments.bounds[:-1]
            - words.by_text.bounds[row_indices],
            "n_words": segments.lengths,
            "size": shingle_sets.lengths,
            "set_hash": shingle_sets.sums().view(np.int64),
            "set_check": shingle_sets.holding(mix64(shingle_sets.values))
            .sums()
            .view(np.int64),
            "hashes": digest_fn(shingle_sets).to_arrow(),
        }


def _identity(shingle_sets: Ragged) -> Ragged:
    return shingle_sets

"""Semi-join wide Parquet rows by row address, for key sets too large for a Bloom filter.

A row address is a data file path plus the row index within that file. Matching addresses are found by joining only the
narrow columns, then packed into bitmaps. The data files are scanned in passes, each broadcasting only its own bitmaps.
As a result, each file is read once and the scan tasks emit only matching rows, regardless of how many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.operators import ordered
from workflow_audit.operators.keyed import union_all
from workflow_audit.operators.prefilter import estimate_broadcast_bytes
from workflow_audit.session import materialize

# Broadcast size limit per scan pass. A pass may exceed it by the bitmaps of one data file.
PASS_BYTES = 64 * 2**20

_WORDS_PER_BITMAP = 16
_FILE, _BITMAP, _WORD, _BIT, _WORDS = (
    f"_address_{name}" for name in ("file", "bitmap", "word", "bit", "words")
)


def supports_row_addresses(rows: DataFrame) -> bool:
    """Return whether ``rows`` comes from a single file scan with only filters and projections applied."""
    try:
        rows.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def semi_join_by_address(
    wide_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``wide_df`` that match ``keys_df`` on ``key``, without shuffling the wide rows."""
    address_columns = {
        _FILE: F.col("_metadata.file_path"),
        _BITMAP: F.expr(f"_metadata.row_index DIV {64 * _WORDS_PER_BITMAP}"),
        _WORD: F.expr(f"int(_metadata.row_index DIV 64 % {_WORDS_PER_BITMAP})"),
        _BIT: F.expr("1L << int(_metadata.row_index % 64)"),
    }
    with_addresses = wide_df.withColumns(address_columns)
    matched_addresses = with_addresses.select(*key, *address_columns).join(
        keys_df, list(key), "semi"
    )
    words_sql = ", ".join(
        f"bit_or(if({_WORD} = {word}, {_BIT}, 0L))" for word in range(_WORDS_PER_BITMAP)
    )
    bitmaps = materialize(
        matched_addresses.groupBy(_FILE, _BITMAP).agg(
            F.expr(f"array({words_sql})").alias(_WORDS)
        )
    )

    def scan_file_range(first_file: str, last_file: str) -> DataFrame:
        in_range = F.col(_FILE).between(first_file, last_file)
        joined = with_addresses.where(in_range).join(
            F.broadcast(bitmaps.where(in_range)), [_FILE, _BITMAP]
        )
        return materialize(
            joined.where(f"(get({_WORDS}, {_WORD}) & {_BIT}) != 0").select(
                *wide_df.columns
            )
        )

    return union_all(
        [
            wide_df.limit(0),
            *(
                scan_file_range(*file_range)
                for file_range in _plan_scan_passes(bitmaps)
            ),
        ]
    )


def _plan_scan_passes(bitmaps: DataFrame) -> list[tuple[str, str]]:
    """Group data files into scan passes by broadcast size and return the first and last file of each pass."""
    broadcast_bytes = (
        estimate_broadcast_bytes([_FILE]) + F.count("*") * 8 * _WORDS_PER_BITMAP
    )
    per_file = bitmaps.groupBy(_FILE).agg(broadcast_bytes.alias("size"))
    with_offsets = ordered.with_running_aggregates(
        per_file, [], [_FILE], ahead=ordered.agg_preceding(F.sum, F.col("size"))
    )
    file_ranges = with_offsets.groupBy(F.floor(F.col("ahead") / PASS_BYTES)).agg(
        F.min(_FILE), F.max(_FILE)
    )
    return [(first, last) for _, first, last in file_ranges.collect()]

"""Join wide rows to a narrow table, using a Bloom filter to avoid shuffling unmatched wide rows.

The narrow side's keys are added to a blocked Bloom filter, in which each key sets a few bits of a single 64-bit word.
The filter is capped at ``MAX_WORDS`` words (32 MB), so it can always be broadcast. Beyond its capacity of 16 million
keys the false positive rate rises, but the exact join that follows keeps the result correct.

The narrow side is read more than once, so it should be a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 128 * 2**20
_HASH_ENTRY_BYTES = 64

MAX_WORDS = 2**22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# A broadcast has about 50 bytes of overhead per row, so pack multiple words into each row.
_WORDS_PER_ROW = 16
_HASH, _ROW, _PLACE, _BITS, _WORDS, _PASSES = (
    f"_filter_{name}" for name in "hash row place bits words passes".split()
)


def max_filter_keys() -> int:
    """Return the key capacity of the largest Bloom filter."""
    return MAX_WORDS * _KEYS_PER_WORD


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the memory needed to broadcast these columns."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) for name in columns
    )
    return F.zeroifnull(F.sum(sum(byte_lengths, F.lit(_HASH_ENTRY_BYTES))))


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_LIMIT_BYTES


def exclude_keys(
    wide: DataFrame, keys: DataFrame, size: int | None = None
) -> DataFrame:
    """Anti join ``wide`` to ``keys``, in a single pass if the keys can be broadcast and otherwise with ``bloom_join``.

    ``size`` is the ``estimate_broadcast_bytes`` result for ``keys``, if it has already been computed.
    """
    if fits_broadcast(
        keys.agg(estimate_broadcast_bytes(keys.columns)).head()[0]
        if size is None
        else size
    ):
        # Use an explicit condition: after a join on column names, the file metadata can no longer be selected.
        renamed_keys = keys.toDF(*(f"_listed_{name}" for name in keys.columns))
        join_condition = [
            F.col(name) == F.col(f"_listed_{name}") for name in keys.columns
        ]
        return wide.join(F.broadcast(renamed_keys), join_condition, "anti")
    return bloom_join(wide, keys, keys.columns, "anti").select(*wide.columns)


def bloom_prefilter(
    wide: DataFrame, narrow: DataFrame, key: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Return all matching wide rows, with a false positive rate of about 0.5%, without shuffling the wide side."""
    return _with_bloom_match(wide, narrow, key, key_count).where(_PASSES).drop(_PASSES)


def bloom_join(
    wide: DataFrame,
    narrow: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    key_count: int | None = None,
) -> DataFrame:
    """Perform an inner, semi, left or anti join that shuffles only the wide rows that pass the Bloom filter.

    A left or anti join reads the wide side twice. The join key must have the same types on both sides. The narrow rows
    are counted unless ``key_count`` is given.
    """
    probed = _with_bloom_match(wide, narrow, key, key_count)
    joined = probed.where(_PASSES).drop(_PASSES).join(narrow, list(key), how)
    if how in ("inner", "semi"):
        return joined
    if how in ("left", "anti"):
        return joined.unionByName(
            probed.where(~F.col(_PASSES)).drop(_PASSES), allowMissingColumns=True
        )
    raise ValueError(
        f"A {how} join needs all rows of the narrow side and cannot be prefiltered."
    )


def _with_bloom_match(
    wide: DataFrame, narrow: DataFrame, key: Sequence[str], key_count: int | None = None
) -> DataFrame:
    key_count = narrow.count() if key_count is None else key_count
    filter_row_count = (
        min(key_count // _KEYS_PER_WORD, MAX_WORDS - 1) // _WORDS_PER_ROW + 1
    )
    # Each bit position uses six bits of the hash; the remaining bits select the word.
    word_index = (
        f"pmod({_HASH} >> {6 * _BITS_PER_KEY}, {filter_row_count * _WORDS_PER_ROW})"
    )
    position_cols = {
        _ROW: F.expr(f"{word_index} DIV {_WORDS_PER_ROW}"),
        _PLACE: F.expr(f"int({word_index} % {_WORDS_PER_ROW})"),
        _BITS: F.expr(
            " | ".join(
                f"(1L << int(({_HASH} >> {6 * n}) & 63))" for n in range(_BITS_PER_KEY)
            )
        ),
    }

    def with_filter_position(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_HASH, F.xxhash64(*key))
            .withColumns(position_cols)
            .drop(_HASH)
        )

    words_sql = ", ".join(
        f"bit_or(if({_PLACE} = {offset}, {_BITS}, 0L))"
        for offset in range(_WORDS_PER_ROW)
    )
    bloom_filter = (
        with_filter_position(narrow)
        .groupBy(_ROW)
        .agg(F.expr(f"array({words_sql})").alias(_WORDS))
    )
    might_contain = F.expr(f"(get({_WORDS}, {_PLACE}) & {_BITS}) <=> {_BITS}")
    probed = (
        with_filter_position(wide)
        .join(F.broadcast(bloom_filter), _ROW, "left")
        .withColumn(_PASSES, might_contain)
    )
    return probed.drop(*position_cols, _WORDS)

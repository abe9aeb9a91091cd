"""Tests for the store: commits are atomic, upserts replace whole rows, and data files are never deleted."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_tuples
from workflow_audit.jobs.catalogs import init_store
from workflow_audit.operators.keyed import DuplicateKeyError
from workflow_audit.sources import store as store_module
from workflow_audit.sources import tables
from workflow_audit.sources.parts import select_parts_to_compact
from workflow_audit.sources.store import Store, Table

PAIRS_TABLE = Table(
    "pairs", {"key": "INT", "value": "STRING"}, key=("key",), stage="none"
)
OTHERS_TABLE = replace(PAIRS_TABLE, name="others")


@pytest.fixture
def pairs(spark):
    row_type = pa.struct({"key": pa.int32(), "value": pa.string()})
    return lambda *rows: spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type))
    ).coalesce(1)


def test_unwritten_table_is_empty_and_not_loaded(store, pairs):
    store.declare(PAIRS_TABLE)
    assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [] and not store.is_loaded(
        PAIRS_TABLE
    )

    store.replace(PAIRS_TABLE, pairs())
    assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [] and store.is_loaded(
        PAIRS_TABLE
    )


def test_replace_preserves_snapshot_for_existing_readers(store, pairs):
    store.replace(PAIRS_TABLE, pairs((1, "old")))
    snapshot_df = store.read(PAIRS_TABLE)
    store.replace(PAIRS_TABLE, snapshot_df.withColumn("value", F.lit("new")))

    assert collect_sorted_tuples(snapshot_df) == [(1, "old")]
    assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [(1, "new")]


def test_failed_transaction_commits_nothing(spark, store, pairs):
    store.replace(PAIRS_TABLE, pairs((1, "old")))
    with pytest.raises(SparkRuntimeException), store.atomic():
        store.upsert(PAIRS_TABLE, pairs((1, "new")))
        store.set_note("done", True)
        assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [(1, "new")]
        store.replace(
            OTHERS_TABLE, pairs((2, "x")).withColumn("value", F.raise_error("stopped"))
        )

    reopened_store = Store(spark, store.root)
    assert collect_sorted_tuples(reopened_store.read(PAIRS_TABLE)) == [(1, "old")]
    assert reopened_store.note("done") is None and not reopened_store.is_loaded(
        OTHERS_TABLE
    )


def test_duplicate_key_is_rejected_before_commit(store, pairs):
    store.replace(PAIRS_TABLE, pairs((1, "old")))
    with pytest.raises(DuplicateKeyError, match="pairs must be unique by key"):
        store.upsert(PAIRS_TABLE, pairs((2, "a"), (2, "b")), check_key=True)
    assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [(1, "old")]


def test_insert_missing_and_upsert_deduplicate_by_key(store, pairs):
    batch_df = pairs((1, "b"), (1, "a"), (1, "c"), (None, "x"), (None, "x")).withColumn(
        "line", F.hash("value")
    )
    ordered_values = [
        row.value for row in batch_df.where("key = 1").orderBy("line").collect()
    ]
    for _ in range(2):
        store.insert_missing(PAIRS_TABLE, batch_df, order=["line"])
        store.upsert(OTHERS_TABLE, batch_df, order=["line"])
        assert collect_sorted_tuples(store.read(PAIRS_TABLE)) == [
            (None, "x"),
            (1, ordered_values[0]),
        ]
        assert collect_sorted_tuples(store.read(OTHERS_TABLE)) == [
            (None, "x"),
            (1, ordered_values[-1]),
        ]
    assert collect_sorted_tuples(
        store.insert_missing(PAIRS_TABLE, pairs((2, "b"), (2, "a"))).rows
    ) == [(2, "a")]


def test_concurrent_writes_to_different_tables_both_commit(spark, store, pairs):
    with store.atomic():
        store.replace(PAIRS_TABLE, pairs((1, "a")))
        Store(spark, store.root).replace(OTHERS_TABLE, pairs((2, "b")))
    assert collect_sorted_tuples(store.read(PAIRS_TABLE)) + collect_sorted_tuples(
        store.read(OTHERS_TABLE)
    ) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("buckets", [0, 2])
def test_random_writes_match_reference_dict_across_compactions(
    store, pairs, monkeypatch, buckets
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    table, rng, expected = (
        replace(PAIRS_TABLE, buckets=buckets),
        Random(3),
        dict.fromkeys(range(40), "first"),
    )
    store.upsert(table, pairs(*expected.items()))
    for step in range(15):
        batch = {
            key: rng.choice([f"step {step}", None]) for key in rng.sample(range(9), 3)
        }
        deleted = dict.fromkeys(rng.sample(range(9), 2))
        if step % 3 == 0:
            store.upsert(table, pairs(*batch.items()))
            expected |= batch
        elif step % 3 == 1:
            store.upsert(
                table,
                pairs(*batch.items()),
                replacing=pairs(*(batch | deleted).items()),
            )
            expected = {
                key: value for key, value in expected.items() if key not in deleted
            } | batch
        else:
            store.insert_missing(table, pairs(*batch.items()))
            expected = batch | expected
        assert collect_sorted_tuples(store.read(table)) == sorted(expected.items())
    assert len({Path(file).parent for file in store.read(table).inputFiles()}) <= 2 * (
        5 * buckets or 4
    )


def test_compaction_bounds_write_amplification_and_buckets_per_run():
    parts, rewritten_size = [
        {"rows": "base", "bucket": bucket, "size": 10**6} for bucket in range(8)
    ], 0
    for batch_id in range(600):
        parts += [
            {"rows": batch_id, "bucket": bucket, "size": 1} for bucket in range(8)
        ]
        parts_to_compact = select_parts_to_compact(parts, max_parts=16, max_buckets=2)
        bucket_sizes = Counter()
        for part in parts_to_compact:
            bucket_sizes[part["bucket"]] += part["size"]
        parts = [part for part in parts if part not in parts_to_compact]
        parts += [
            {"rows": -batch_id, "bucket": bucket, "size": size}
            for bucket, size in bucket_sizes.items()
        ]
        rewritten_size += bucket_sizes.total()
        assert len(bucket_sizes) <= 2 and len(parts) <= 8 * 20
    assert rewritten_size < 5 * 600 * 8


def test_init_adds_missing_tables_and_columns_idempotently(spark, store):
    columns = {
        name: data_type
        for name, data_type in tables.MENTIONS.columns.items()
        if name != "commit_sha"
    }
    legacy_table = replace(tables.MENTIONS, columns=columns)
    row = ("a/b", "ci.yml", 4, "acme/cache", "v1", "v2", True)
    store.replace(legacy_table, spark.createDataFrame([row], legacy_table.schema))
    assert "commit_sha" not in store.read(tables.MENTIONS).columns

    init_store(store)
    files = sorted(Path(store.root).rglob("*"))
    init_store(store)

    assert collect_sorted_tuples(store.read(tables.MENTIONS)) == [(*row, None)]
    assert all(
        store.read(table).columns == list(table.columns) for table in tables.CORE_TABLES
    )
    assert sorted(Path(store.root).rglob("*")) == files

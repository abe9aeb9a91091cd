"""Helpers for running streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from workflow_audit.session import save, get_checkpoint_dir
from workflow_audit.sources.folders import Folder
from workflow_audit.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: The maximum number of input files per micro-batch. Defaults to all available files.
        interval: The trigger interval, such as "5 minutes". If unset, the query processes available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of changed rows to ``process_batch``.

    The query resumes from its checkpoint in the store. Spark may replay the last batch after a restart, so
    ``process_batch`` must be idempotent.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(**trigger_options)
        .start()
    )


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def held(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch to temporary storage, so that multiple actions do not recompute it and its state."""
    spark = batch_df.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary("batch") as temp_dir:
        yield save(batch_df, f"{temp_dir}/rows").rows

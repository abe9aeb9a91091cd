"""Streaming jobs that read repository snapshots to maintain current usages and alert on outdated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.operators import outdated, outlines, scan
from workflow_audit.operators.history import SNAPSHOT_ORDER
from workflow_audit.operators.keyed import latest_by_key
from workflow_audit.session import materialize
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store, Table
from workflow_audit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    await_termination,
)


def follow_usages(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the usages from each repository's latest snapshot.

    Newer snapshots are identified by ID and timestamp alone, so stale or superseded ones are never parsed. The latest
    snapshot per repository is tracked separately, because a snapshot without workflows produces no usage rows.
    """

    def process_batch(batch_df: DataFrame) -> None:
        applied_snapshots = store.read(tables.LIVE_SNAPSHOTS).select(
            REPO_COL, F.struct(*SNAPSHOT_ORDER).alias("applied")
        )
        incoming_snapshots = latest_by_key(
            batch_df.select(REPO_COL, *SNAPSHOT_ORDER), [REPO_COL], SNAPSHOT_ORDER
        ).join(applied_snapshots, REPO_COL, "left")
        with store.atomic():
            is_newer = F.isnull("applied") | (
                F.struct(*SNAPSHOT_ORDER) > F.col("applied")
            )
            new_snapshots = store.upsert(
                tables.LIVE_SNAPSHOTS, incoming_snapshots.where(is_newer)
            )
            if new_snapshots.row_count:
                usages = _extract_batch_usages(
                    audit,
                    store,
                    tables.LIVE_OUTLINES,
                    batch_df,
                    only=new_snapshots.rows.select("snapshot_id"),
                )
                store.upsert(tables.LIVE_USAGES, usages, replacing=new_snapshots.rows)

    await_termination(
        start(
            audit.landing.stream("repo_snapshots", trigger.files_per_batch),
            store,
            "usages",
            process_batch,
            trigger,
        )
    )
    return store.read(tables.LIVE_USAGES)


def raise_alerts(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append one alert the first time that any snapshot shows a repository using an outdated action version."""

    def process_batch(batch_df: DataFrame) -> None:
        flagged_usages = outdated.flags(
            _extract_batch_usages(audit, store, tables.ALERT_OUTLINES, batch_df),
            audit.versioned_actions,
        )
        mentions = outdated.mentions(flagged_usages, audit.exclusions, audit.settings)
        mentions_by_alert = mentions.groupBy(*tables.ALERTS.key, "latest_version")
        store.insert_missing(
            tables.ALERTS,
            mentions_by_alert.agg(F.min("snapshot_id").alias("snapshot_id")),
        )

    await_termination(
        start(
            audit.landing.stream("repo_snapshots", trigger.files_per_batch),
            store,
            "alerts",
            process_batch,
            trigger,
        )
    )
    return store.read(tables.ALERTS)


def _extract_batch_usages(
    audit: Audit,
    store: Store,
    cache_table: Table,
    batch_df: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Extract usages from a micro-batch of snapshots.

    With ``settings.reuse_outlines``, parse only file contents missing from ``cache_table`` and cache their outlines.
    """
    if not audit.settings.reuse_outlines:
        return scan.snapshot_usages(batch_df, only)
    file_digests = materialize(outlines.compute_snapshot_digests(batch_df, only))
    store.insert_missing(
        cache_table,
        outlines.parse_missing_outlines(
            scan.get_snapshot_yaml_entries(batch_df),
            file_digests,
            store.read(cache_table),
        ),
    )
    return scan.usages(outlines.findings(file_digests, store.read(cache_table)))

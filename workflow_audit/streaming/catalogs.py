"""Streaming jobs that maintain the tag and eligible repository tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.operators import repos, tags
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store
from workflow_audit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    held,
    start,
    await_termination,
)


def follow_tags(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert new and moved tags as tag pages arrive."""
    changes = tags.summarize_tag_history(
        audit.landing.stream("tag_responses", trigger.files_per_batch)
    )
    await_termination(
        start(
            changes,
            store,
            "tags",
            lambda batch_df: store.upsert(tables.LIVE_TAGS, batch_df),
            trigger,
        )
    )
    return store.read(tables.LIVE_TAGS)


def follow_eligible_repos(
    audit: Audit, store: Store, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert repositories eligible for scanning and delete those no longer eligible, as search pages arrive.

    Ineligible repositories remain in the streaming state, so that a late-arriving older page cannot reinsert them.
    """
    entries = repos.search_entries(
        audit.landing.stream("repo_search_pages", trigger.files_per_batch)
    )
    quarantine_store = store.reopened()

    def upsert_eligible_repos(batch_df: DataFrame) -> None:
        with held(
            batch_df.withColumnRenamed("fetched_at", "seen_at")
        ) as latest_entries:
            store.upsert(
                tables.LIVE_ELIGIBLE,
                latest_entries.where(repos.is_eligible(audit.settings)),
                replacing=latest_entries,
            )

    def quarantine_rejected_entries(batch_df: DataFrame) -> None:
        quarantine_store.upsert(
            tables.LIVE_QUARANTINE, repos.get_rejected_entries(batch_df)
        )

    await_termination(
        start(
            repos.get_latest_entries(entries),
            store,
            "eligible",
            upsert_eligible_repos,
            trigger,
        ),
        start(
            entries.where(F.isnotnull("reason")),
            quarantine_store,
            "eligible-quarantine",
            quarantine_rejected_entries,
            trigger,
        ),
    )
    return store.read(tables.LIVE_ELIGIBLE)

"""End-to-end audit pipeline, from landed feeds to stored proposals."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.jobs import catalogs, proposing, scanning
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import summary
from workflow_audit.session import run_concurrently
from workflow_audit.settings import Method, Mode
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store

log = logging.getLogger(__name__)


def run_audit(
    audit: Audit,
    mode: Mode = Mode.UPGRADE,
    method: Method = Method.EXACT,
    allow_empty: bool = False,
) -> JobResult:
    """Run the stages in order against the audit's store. Returns each repository's outcome and the per-stage counts.

    Rerunning with the same run time, mode and method skips the stages that have already completed.
    """
    if audit.store is None:
        raise ValueError(
            "A full run needs settings.store_dir: each stage reads what the earlier ones stored."
        )
    scan_job = partial(scanning.scan_checkouts, method=method, allow_empty=allow_empty)
    # Stages within a group are independent, so they can run concurrently.
    stage_groups = [
        {"load-repos": catalogs.load_repos, "load-actions": catalogs.load_actions},
        {"load-tags": partial(catalogs.load_tags, refresh=True), "scan": scan_job},
        {
            "flag": partial(
                scanning.flag_outdated, method=method, allow_empty=allow_empty
            )
        },
        {"propose": partial(proposing.propose, mode=mode, method=method)},
    ]
    run_id = f"{audit.settings.run_time.isoformat()} {mode} {method}"

    catalogs.init_store(audit.store)
    counts = {}
    for stages in stage_groups:
        results = run_concurrently(
            audit.spark,
            *(partial(_run_stage, audit, run_id, *stage) for stage in stages.items()),
        )
        counts |= {
            f"{name}.{metric}": count
            for name, stage_counts in zip(stages, results)
            for metric, count in stage_counts.items()
        }

    is_current_run = (F.col("run_time") == F.lit(audit.settings.run_time)) & (
        F.col("mode") == mode.value
    )
    outcomes_df = audit.stored(tables.OUTCOMES).where(is_current_run)
    usages_df = audit.usages_by(method)
    flags_df = audit.flags(method)
    return JobResult(
        summary.build_repo_funnel(
            audit.repos, audit.files, usages_df, flags_df, outcomes_df, audit.settings
        ),
        counts,
    )


def _run_stage(
    audit: Audit, run: str, name: str, job: Callable[[Audit, Store], JobResult]
) -> dict[str, int]:
    """Run a stage unless this run already completed it. Its tables and checkpoint are committed atomically."""
    store = audit.store.reopened()
    checkpoint_key = f"finished {name}"
    checkpoint = store.note(checkpoint_key)
    if checkpoint and checkpoint["run"] == run:
        log.info("%s: finished earlier, skipped", name)
        return checkpoint["counts"]
    with store.atomic():
        counts = job(audit, store).counts
        store.set_note(checkpoint_key, {"run": run, "counts": counts})
    log.info("%s: %s", name, counts)
    return counts

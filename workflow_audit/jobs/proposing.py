"""Jobs that patch files and draft pull requests. They write to the store only: nothing is pushed or opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.audit import Audit
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators import (
    proposals,
    pull_requests,
    rebase,
    rewrite,
    templates,
)
from workflow_audit.session import (
    WriteResult,
    run_concurrently,
    materialize,
    repartition_if_small,
)
from workflow_audit.settings import Method, Mode
from workflow_audit.sources import tables
from workflow_audit.sources.store import Store


def patch_files(
    audit: Audit, store: Store, mode: Mode, method: Method = Method.EXACT
) -> JobResult:
    """Store a preview of the patched files without excluding any repository from future proposals."""
    patched_df = rewrite.patched_files(
        audit.files, audit.mentions(mode, method), mode, method
    )
    saved = store.replace(tables.PATCH_PREVIEW, patched_df)
    return JobResult(saved.rows, {"patched_files": saved.row_count})


def rebase_edits(audit: Audit, store: Store, mode: Mode) -> JobResult:
    """Rebase the audit's edits onto each repository's latest snapshot and store the patched files.

    Upstream changes are preserved, and edits that they supersede are dropped. A repository with no remaining edits is
    excluded as unchanged in the same commit. Returns the output of ``rebase.classify_rebase_outcomes``.
    """
    return _rebase_proposals(audit, store, mode)[0]


def propose(
    audit: Audit,
    store: Store,
    mode: Mode,
    method: Method = Method.EXACT,
    declined: DataFrame | None = None,
    rebased: bool = False,
) -> JobResult:
    """Draft one pull request per repository with pending changes and no competing pull request. Returns the new drafts.

    Patches, outcomes, drafts and exclusions are committed atomically: an interrupted run changes no table, and a
    completed run prevents later runs from proposing the same repository again. With ``rebased``, the edits are first
    rebased as in ``rebase_edits``, which always uses the exact method.
    """
    with store.atomic():
        if rebased:
            rebase_result, mentions_df = _rebase_proposals(audit, store, mode)
            patches_df = rebase_result.rows.where("edit_count > 0")
        else:
            mentions_df = _get_pending_mentions(audit, store, mode, method)
            patches_df = rewrite.patched_files(audit.files, mentions_df, mode, method)
        return _store_drafts(
            audit,
            store,
            mode,
            mentions_df,
            patches_df,
            templates.get_repo_templates(audit.files),
            declined,
        )[0]


def review(
    audit: Audit,
    store: Store,
    answers_df: DataFrame,
    mode: Mode,
    method: Method = Method.EXACT,
) -> JobResult:
    """Draft pull requests for the repositories that the operator approved, and exclude the rest as declined.

    ``answers_df`` has the columns ``repo_full_name`` and ``answer``. Only y or Y approves; any other answer, conflicting
    answers or a missing answer declines. Approved pull requests are stored as in ``propose``, in the same commit as the
    review log. Returns this run's reviews, with the ``final_body`` to send for each approved one.
    """
    mentions_df, templates_df = run_concurrently(
        store.spark,
        lambda: _get_pending_mentions(audit, store, mode, method),
        lambda: materialize(templates.get_repo_templates(audit.files)),
    )
    declined_df = proposals.get_unapproved_repos(mentions_df, answers_df)
    open_pr_counts_df = pull_requests.count_open_prs(*audit.pull_request_feeds)
    with store.atomic():
        patches_df = rewrite.patched_files(audit.files, mentions_df, mode, method)
        draft_result, outcomes_df = _store_drafts(
            audit, store, mode, mentions_df, patches_df, templates_df, declined_df
        )
        reviewed_df = outcomes_df.where(F.col("outcome").isin("proposed", "declined"))
        pr_metadata_df = proposals.build_pr_metadata(
            reviewed_df, audit.repos, templates_df, mode, audit.settings
        )
        reviews_df = _add_run_metadata(
            proposals.reviews(
                pr_metadata_df, open_pr_counts_df, store.read(tables.EXCLUSIONS)
            ),
            audit,
            mode,
        )
        saved_reviews = store.append(
            tables.REVIEWS,
            reviews_df,
            declined=F.count_if(F.col("reason") == "declined"),
        )
    bodies_df = proposals.merge_draft_parts(draft_result.rows, text="").select(
        REPO_COL, F.col("text").alias("final_body")
    )
    result_df = saved_reviews.rows.join(bodies_df, REPO_COL, "left").select(
        *saved_reviews.rows.columns, "final_body"
    )
    return JobResult(result_df, draft_result.counts | saved_reviews.metrics)


def record_outcomes(
    audit: Audit, store: Store, mode: Mode, method: Method = Method.EXACT
) -> JobResult:
    """Store the same outcomes and exclusions as ``propose``, without storing patches or drafting pull requests."""
    mentions_df = _get_pending_mentions(audit, store, mode, method)
    patched_df = rewrite.patched_files(audit.files, mentions_df, mode, method)
    outcomes_df = proposals.outcomes(mentions_df, patched_df, audit.blocked_repos, mode)
    with store.atomic():
        saved_outcomes = store.append(
            tables.OUTCOMES, _add_run_metadata(outcomes_df, audit, mode)
        )
        exclude_repos(audit, store, proposals.exclusions(saved_outcomes.rows))
    return JobResult(saved_outcomes.rows, {"handled": saved_outcomes.row_count})


def exclude_repos(audit: Audit, store: Store, repos_df: DataFrame) -> WriteResult:
    """Exclude repositories from future proposals.

    Existing reasons are never overwritten: a stored reason takes precedence, then one landed from earlier runs.
    """
    exclusions_df = audit.exclusions.withColumn("is_new", F.lit(False)).unionByName(
        repos_df.withColumn("is_new", F.lit(True))
    )
    return store.insert_missing(tables.EXCLUSIONS, exclusions_df, order=["is_new"])


def _rebase_proposals(
    audit: Audit, store: Store, mode: Mode
) -> tuple[JobResult, DataFrame]:
    """Return the ``rebase_edits`` result and the remaining mentions for the repositories that it did not exclude."""
    pending_mentions_df = _get_pending_mentions(audit, store, mode, Method.EXACT)
    current_files_df = materialize(
        rebase.get_current_files(
            pending_mentions_df,
            audit.files,
            audit.landing.read_if_landed("repo_snapshots"),
        )
    )
    rebased_mentions_df = materialize(
        rebase.rebase_mentions(
            pending_mentions_df, repartition_if_small(current_files_df)
        )
    )
    outcomes_df = rebase.classify_rebase_outcomes(
        pending_mentions_df,
        current_files_df,
        rewrite.patched_files(current_files_df, rebased_mentions_df, mode),
    )
    metrics = {
        outcome: F.count_if(F.col("outcome") == outcome)
        for outcome in ("removed", "unchanged", "clean", "rebased")
    }
    with store.atomic():
        saved = store.replace(
            tables.REBASED_FILES, _add_run_metadata(outcomes_df, audit, mode), **metrics
        )
        unchanged_repos_df = rebase.get_unchanged_repos(saved.rows)
        exclude_repos(audit, store, unchanged_repos_df)
    return JobResult(saved.rows, saved.metrics), rebased_mentions_df.join(
        unchanged_repos_df, REPO_COL, "anti"
    )


def _store_drafts(
    audit: Audit,
    store: Store,
    mode: Mode,
    mentions_df: DataFrame,
    patches_df: DataFrame,
    templates_df: DataFrame,
    declined: DataFrame | None,
) -> tuple[JobResult, DataFrame]:
    """Atomically commit patches, outcomes, drafts and exclusions. Returns the drafts and the outcomes."""
    with store.atomic():
        saved_patches = store.append(
            tables.PATCHED_FILES, _add_run_metadata(patches_df, audit, mode)
        )
        outcomes_df = proposals.outcomes(
            mentions_df, saved_patches.rows, audit.blocked_repos, mode, declined
        )
        saved_outcomes = store.append(
            tables.OUTCOMES, _add_run_metadata(outcomes_df, audit, mode)
        )

        def write_drafts() -> WriteResult:
            is_first_part = F.col("part") == 1
            drafts_df = proposals.drafts(
                saved_outcomes.rows,
                mentions_df,
                saved_patches.rows,
                audit.repos,
                templates_df,
                mode,
                audit.settings,
            )
            return store.append(
                tables.PROPOSALS,
                _add_run_metadata(drafts_df, audit, mode),
                proposals=F.count_if(is_first_part),
            )

        saved_drafts, _ = run_concurrently(
            store.spark,
            write_drafts,
            lambda: exclude_repos(
                audit, store, proposals.exclusions(saved_outcomes.rows)
            ),
        )
    counts = {
        "handled": saved_outcomes.row_count,
        "patched_files": saved_patches.row_count,
        **saved_drafts.metrics,
    }
    return JobResult(saved_drafts.rows, counts), saved_outcomes.rows


def _get_pending_mentions(
    audit: Audit, store: Store, mode: Mode, method: Method
) -> DataFrame:
    mentions_df = audit.mentions(mode, method)
    # An audit that is not backed by this store has not applied its exclusions, so apply them here.
    if audit.store is None or audit.store.root != store.root:
        mentions_df = mentions_df.join(store.read(tables.EXCLUSIONS), REPO_COL, "anti")
    return materialize(mentions_df)


def _add_run_metadata(df: DataFrame, audit: Audit, mode: Mode) -> DataFrame:
    return df.withColumns(
        {"run_time": F.lit(audit.settings.run_time), "mode": F.lit(mode.value)}
    )

"""Draft pull requests: classify each repository with mentions and build the pull request text for proposed ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import evaluate_once, first_matching_case
from workflow_audit.functions.names import REPO_COL, last_segment
from workflow_audit.operators import ordered
from workflow_audit.operators.keyed import union_all
from workflow_audit.operators.rewrite import target
from workflow_audit.operators.templates import split_at_description
from workflow_audit.settings import Mode, Settings

SHORT_SHA_LENGTH = 7
_FILE_ORDER_COLUMNS = ["file_path", "line_number", "start_column"]


class ProposalText(NamedTuple):
    verb: str
    title: str
    title_of_one: str
    branch: str
    introduction: str


# Static proposal text for each mode. The title is also used as the commit message.
PROPOSAL_TEXT_BY_MODE = {
    Mode.UPGRADE: ProposalText(
        verb="Updated",
        title="chore: Update outdated GitHub Actions versions",
        title_of_one="chore: Update outdated GitHub Actions version",
        branch="update-actions",
        introduction="This PR updates outdated GitHub Action versions.\n\n",
    ),
    Mode.PIN: ProposalText(
        verb="Pinned",
        title="chore: Pin GitHub Actions to commit SHAs",
        title_of_one="chore: Pin GitHub Action to commit SHA",
        branch="pin-actions-to-sha",
        introduction=(
            "Whoever controls an action can point its tags at other code at any time, and that code then runs with "
            "this repository's secrets. A commit SHA cannot be moved, so pinning makes builds reproducible and more "
            "secure. Each action below is pinned to the commit that its tag names today; the tag stays as a "
            "comment.\n\n"
        ),
    ),
}


def build_change_lines(mentions: DataFrame, mode: Mode) -> DataFrame:
    """Build a Markdown bullet for each mention that has a target version or SHA, keeping the mention's position."""
    display_version = (
        F.left(target(mode), F.lit(SHORT_SHA_LENGTH))
        if mode == Mode.PIN
        else target(mode)
    )
    line_format = f"- {PROPOSAL_TEXT_BY_MODE[mode].verb} `%s` from `%s` to `%s` in `%s`"
    line = F.format_string(
        line_format, "action_name", "detected_version", display_version, "file_path"
    )
    # The textual method has no column positions and produces at most one mention per line.
    start_column = (
        F.col("start_column") if "start_column" in mentions.columns else F.lit(0)
    )
    return mentions.where(target(mode) != "").select(
        REPO_COL,
        F.lit(mode.value).alias("mode"),
        "file_path",
        "line_number",
        start_column.alias("start_column"),
        line.alias("line"),
    )


def number_change_lines(lines: DataFrame) -> DataFrame:
    """Number each repository's bullets in the order they appear in its proposal."""
    return ordered.with_row_number(
        lines, [REPO_COL, "mode"], _FILE_ORDER_COLUMNS, "position"
    ).select(REPO_COL, "mode", "position", "line")


def outcomes(
    mentions: DataFrame,
    patched_files: DataFrame,
    blocked: DataFrame,
    mode: Mode,
    declined: DataFrame | None = None,
) -> DataFrame:
    """Classify each repository with a mention as unchanged, blocked, declined by the operator, or proposed."""
    signals = [
        mentions.select(REPO_COL, F.lit(True).alias("mention")),
        patched_files.select(REPO_COL, F.lit(True).alias("file")),
        blocked.where(f"blocks_{mode}").select(
            REPO_COL, F.lit("blocked").alias("veto")
        ),
    ]
    if declined is not None:
        signals.append(declined.select(REPO_COL, F.lit("declined").alias("veto")))
    outcome = first_matching_case(
        unchanged=F.count("file") == 0,
        blocked=F.bool_or(F.col("veto") == "blocked"),
        declined=F.bool_or(F.col("veto") == "declined"),
    ).otherwise("proposed")
    return (
        union_all(signals)
        .groupBy(REPO_COL)
        .agg(
            F.count("mention").alias("mention_count"),
            F.count("file").alias("file_count"),
            outcome.alias("outcome"),
        )
        .where(F.col("mention_count") > 0)
    )


def get_unapproved_repos(mentions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the mentioned repositories that have no ``answer``, or any answer other than y or Y."""
    is_yes = F.col("answer").isin("y", "Y").eqNullSafe(True)
    approved_repos = (
        answers.groupBy(REPO_COL)
        .agg(F.bool_and(is_yes).alias("accepted"))
        .where("accepted")
    )
    return (
        mentions.select(REPO_COL)
        .distinct()
        .join(approved_repos, REPO_COL, "left")
        .where(F.isnull("accepted"))
        .select(REPO_COL)
    )


def exclusions(repo_outcomes: DataFrame) -> DataFrame:
    """Exclude every processed repository from further proposals, regardless of its outcome."""
    outcome = F.col("outcome")
    return repo_outcomes.select(
        REPO_COL,
        F.when(outcome == "proposed", "created").otherwise(outcome).alias("reason"),
    )


def drafts(
    repo_outcomes: DataFrame,
    mentions: DataFrame,
    patched_files: DataFrame,
    repos: DataFrame,
    templates: DataFrame,
    mode: Mode,
    settings: Settings,
) -> DataFrame:
    """Build the draft pull request for each proposed repository, with everything a client needs to open it.

    ``text`` is the payload: the body embedded in the repository's template. Long drafts are split at line boundaries
    into ``part_count`` rows, each with its subset of ``files``, so no single task holds a monorepo's entire draft.
    A client posts the first part as the description and the rest as comments. ``body_start`` and ``body_length``
    locate the body within each part's text. Use ``assemble_proposals`` to merge the parts.
    """
    proposed_repos = repo_outcomes.where(F.col("outcome") == "proposed").select(
        REPO_COL, "mention_count"
    )
    paths = patched_files.select(
        REPO_COL, "file_path", F.col("file_path").alias("files")
    )
    lines_and_paths = union_all(
        [build_change_lines(mentions, mode).drop("mode"), paths]
    ).join(proposed_repos, REPO_COL, "semi")
    text_parts = ordered.concat_text_in_parts(
        lines_and_paths,
        [REPO_COL],
        _FILE_ORDER_COLUMNS,
        settings.part_bytes,
        line="\n",
        files="\n",
    )

    def text_or_empty(condition: Column, text: Column | str) -> Column:
        return F.when(condition, text).otherwise("")

    is_first = F.col("part") == 1
    is_last = F.col("part") == F.col("part_count")
    changes = text_or_empty(F.isnotnull("line"), F.concat("line", F.lit("\n")))
    body = F.concat(
        text_or_empty(is_first, PROPOSAL_TEXT_BY_MODE[mode].introduction), changes
    )
    template_prefix = text_or_empty(is_first, F.col("around.before"))
    pr_metadata = build_pr_metadata(proposed_repos, repos, templates, mode, settings)
    return (
        text_parts.join(pr_metadata, REPO_COL)
        .select("*", evaluate_once(around=split_at_description(F.col("template"))))
        .select(
            *pr_metadata.drop("template").columns,
            "part",
            "part_count",
            "files",
            F.concat(
                template_prefix, body, text_or_empty(is_last, F.col("around.after"))
            ).alias("text"),
            (F.length(template_prefix) + 1).alias("body_start"),
            F.length(body).alias("body_length"),
            F.when(is_first, F.col("template")).alias("template"),
        )
    )


def build_pr_metadata(
    repo_outcomes: DataFrame,
    repos: DataFrame,
    templates: DataFrame,
    mode: Mode,
    settings: Settings,
) -> DataFrame:
    """Build each repository's pull request metadata (title, branches and template), excluding its text and files."""
    proposal_text = PROPOSAL_TEXT_BY_MODE[mode]
    branch = f"{settings.branch_prefix}/{proposal_text.branch}-{int(settings.run_time.timestamp())}"
    base = F.coalesce("default_branch", F.lit("main"))
    return (
        repo_outcomes.join(repos.select(REPO_COL, "default_branch"), REPO_COL, "left")
        .join(templates.select(REPO_COL, "template"), REPO_COL, "left")
        .select(
            REPO_COL,
            "mention_count",
            F.when(F.col("mention_count") == 1, proposal_text.title_of_one)
            .otherwise(proposal_text.title)
            .alias("title"),
            F.lit(proposal_text.title).alias("commit_message"),
            F.lit(branch).alias("branch_name"),
            F.lit(f"{settings.operator_login}:{branch}").alias("head"),
            base.alias("base"),
            _compare_url(base, branch, settings).alias("compare_url"),
            F.lit(True).alias("draft"),
            "template",
        )
    )


def reviews(
    pr_metadata: DataFrame, open_pr_counts: DataFrame, excluded_repos: DataFrame
) -> DataFrame:
    """Build operator review records: pull request metadata, open workflow pull request count and exclusion ``reason``."""
    review_columns = {
        "prs_to_review": F.zeroifnull("workflow_pr_count"),
        "uses_template": F.isnotnull("template"),
    }
    return (
        pr_metadata.join(open_pr_counts, REPO_COL, "left")
        .join(excluded_repos, REPO_COL)
        .withColumns(review_columns)
    )


def assemble_proposals(draft_parts: DataFrame, mode: Mode) -> DataFrame:
    """Merge each draft into one row with its ``files``, its ``body`` and the body's trailing list of ``changes``.

    All parts of a draft are concatenated in a single task, so a draft cannot exceed 2 GB.
    """
    bodies = draft_parts.withColumn(
        "body", F.substr("text", "body_start", "body_length")
    )
    changes = F.substr("body", F.lit(len(PROPOSAL_TEXT_BY_MODE[mode].introduction) + 1))
    passthrough_columns = draft_parts.drop(
        "part", "part_count", "text", "body_start", "body_length", "template"
    ).columns
    return merge_draft_parts(bodies, files="\n", body="").select(
        *passthrough_columns, changes.alias("changes"), "body", "template"
    )


def merge_draft_parts(draft_parts: DataFrame, **separators: str) -> DataFrame:
    """Return the first part of each draft, with the given columns concatenated across all of its parts."""
    concat_exprs = (
        ordered.concat_in_order(name, separator, ["part"])
        for name, separator in separators.items()
    )
    concatenated = (
        draft_parts.where("part_count > 1").groupBy(REPO_COL).agg(*concat_exprs)
    )
    multipart_drafts = (
        draft_parts.where("part_count > 1 AND part = 1")
        .drop(*separators)
        .join(concatenated, REPO_COL)
    )
    return draft_parts.where("coalesce(part_count, 1) = 1").unionByName(
        multipart_drafts
    )


def _compare_url(base: Column, branch: str, settings: Settings) -> Column:
    """Build the URL where the operator can review the fork's diff before the pull request is opened."""
    return F.format_string(
        "%s/%s/compare/%s...%s:%s:%s?expand=1",
        F.lit(settings.host_url),
        REPO_COL,
        base,
        F.lit(settings.operator_login),
        last_segment(REPO_COL),
        F.lit(branch),
    )

"""Parse and update the Markdown tracker as ``line_id`` and ``line`` rows. It is hand-edited, so any line may be malformed."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.text import null_if_empty, strip
from workflow_audit.functions.times import parse_date, utc_day
from workflow_audit.operators import ordered
from workflow_audit.operators.keyed import lookup_join

# Tracker layout: header lines, row format, and the indexes of the pipe-delimited date and status cells.
HEADER = [
    "# Pull Request Tracker",
    "",
    "| Date | Repo | PR | Status |",
    "|---|---|---|---|",
]
ROW_FORMAT = "| %s | %s | [%s](%s) | %s |"
DATE_CELL, STATUS_CELL = 1, 4


def entries(lines: DataFrame, host_url: str) -> DataFrame:
    """Parse table rows that link to a pull request. The URL is authoritative; its label and other cells may be wrong."""
    path_segments = F.split(F.substr("pr_url", F.lit(len(host_url) + 2)), "/")
    return (
        lines.withColumn("pr_url", _extract_pr_url(host_url))
        .where(F.isnotnull("pr_url"))
        .select(
            "line_id",
            "pr_url",
            F.array_join(F.slice(path_segments, 1, 2), "/").alias(REPO_COL),
            F.get(path_segments, 3).try_cast("bigint").alias("pr_number"),
            parse_date(_get_cell(DATE_CELL)).alias("created_on"),
            null_if_empty(_get_cell(STATUS_CELL)).alias("status"),
        )
    )


def refresh_statuses(lines: DataFrame, statuses: DataFrame, host_url: str) -> DataFrame:
    """Return every line, with stale status cells updated and all other text unchanged."""
    joined = lookup_join(
        lines.withColumn("pr_url", _extract_pr_url(host_url)),
        statuses.select("pr_url", "status"),
        "pr_url",
    )
    new_cell = F.format_string(" %s ", "status")
    updated_cells = F.transform(
        _split_cells(),
        lambda cell, index: F.when(index == STATUS_CELL, new_cell).otherwise(cell),
    )
    return joined.withColumn(
        "changed", (_get_cell(STATUS_CELL) != F.col("status")).eqNullSafe(True)
    ).select(
        *lines.drop("line").columns,
        F.when(F.col("changed"), F.array_join(updated_cells, "|"))
        .otherwise(F.col("line"))
        .alias("new_line"),
        "changed",
    )


def render_ledger(ledger: DataFrame, after_line: int | None = None) -> DataFrame:
    """Render ledger rows, oldest first, as a new tracker with a header or as lines to append after ``after_line``."""
    rendered = ledger.select("created_at", "pr_url", _format_row().alias("line"))
    first_id = 1 + (len(HEADER) if after_line is None else after_line)
    body = ordered.with_row_number(
        rendered, [], ["created_at", "pr_url"], "line_id", first_id
    ).select("line_id", "line")
    return (
        _build_header(ledger.sparkSession).unionByName(body)
        if after_line is None
        else body
    )


def find_unlisted_prs(ledger: DataFrame, lines: DataFrame, host_url: str) -> DataFrame:
    """Return the ledger rows missing from the tracker, each with its rendered ``line``.

    Links to other hosts are not parsed as tracker entries, so those rows count as listed only on an exact line match.
    """
    unmatched = ledger.join(
        entries(lines, host_url).select("pr_url").distinct(), "pr_url", "anti"
    )
    return unmatched.withColumn("line", _format_row()).join(
        lines.select("line").distinct(), "line", "anti"
    )


def append_unlisted_prs(
    lines: DataFrame, ledger: DataFrame, host_url: str
) -> DataFrame:
    """Append unlisted ledger rows to the tracker in insertion order, adding a header if the tracker is empty.

    The result is numbered consecutively from 1. A line's ``origin`` is existing, header or appended, and existing
    lines keep their previous id in ``earlier_id``.
    """
    initial_lines, origin = (
        (_build_header(lines.sparkSession), "header")
        if lines.isEmpty()
        else (lines, "existing")
    )
    base_lines = initial_lines.select(
        F.col("line_id").alias("place"), "line", F.lit(False).alias("is_new")
    )
    new_lines = find_unlisted_prs(ledger, lines, host_url).select(
        "record_id", "line", F.lit(True)
    )
    numbered = ordered.with_row_number(
        base_lines.union(new_lines), [], ["is_new", "place"], "line_id"
    )
    with_origin = numbered.withColumn(
        "origin", F.when(F.col("is_new"), "appended").otherwise(origin)
    )
    earlier_id = F.when(F.col("origin") == "existing", F.col("place"))
    return with_origin.select(
        "line_id", "line", "origin", earlier_id.alias("earlier_id")
    )


def reconcile_with_ledger(tracker_entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the pull requests that differ between the tracker and the ledger, with the type of mismatch."""
    tracker_prs = tracker_entries.groupBy("pr_url").agg(
        F.max_by("status", "line_id").alias("tracker_status"),
        F.count("*").alias("tracker_line_count"),
    )
    ledger_prs = ledger.select(
        "pr_url", F.col("status").alias("ledger_status"), F.lit(True).alias("recorded")
    )
    mismatch_type = first_matching_case(
        not_in_ledger=F.isnull("recorded"),
        not_in_tracker=F.isnull("tracker_line_count"),
        status_differs=~F.col("tracker_status").eqNullSafe(F.col("ledger_status")),
        listed_twice=F.col("tracker_line_count") > 1,
    )
    return (
        tracker_prs.join(ledger_prs, "pr_url", "full")
        .select(
            "pr_url",
            mismatch_type.alias("problem"),
            "tracker_status",
            "ledger_status",
            "tracker_line_count",
        )
        .where(F.isnotnull("problem"))
        .fillna(0)
    )


def _build_header(spark: SparkSession) -> DataFrame:
    line_ids = spark.range(1, len(HEADER) + 1, numPartitions=1).toDF("line_id")
    return line_ids.withColumn(
        "line", F.element_at(F.lit(HEADER), F.col("line_id").cast("int"))
    )


def _format_row() -> Column:
    return F.format_string(
        ROW_FORMAT,
        utc_day("created_at").cast("string"),
        REPO_COL,
        "pr_url",
        "pr_url",
        "status",
    )


def _extract_pr_url(host_url: str) -> Column:
    link_pattern = (
        rf"(?s)\A\|[^\[]*+\[.*?\]\(({re.escape(host_url)}/[^/]+/[^/]+/pull/[0-9]+)\)"
    )
    return null_if_empty(F.regexp_extract(strip(F.col("line")), link_pattern, 1))


def _split_cells() -> Column:
    return F.split("line", r"\|")


def _get_cell(index: int) -> Column:
    return strip(F.get(_split_cells(), index))

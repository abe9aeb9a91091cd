"""Apply version edits to workflow files.

Edits are grouped by file, so the size of a group is bounded by the size of its file. Files without edits are
filtered out at scan time; only the rest are shuffled for the join with their edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import let
from workflow_audit.functions.names import FILE_KEY
from workflow_audit.operators import addresses, prefilter
from workflow_audit.operators.scan import filter_yaml_files
from workflow_audit.session import WriteResult, save, repartition_by_row_count
from workflow_audit.settings import Method, Mode

_FILES_PER_TASK = 20_000

# Java regexes use the same line terminators as YAML, so these patterns match the parser's line numbering.
_LINE_SPLIT_PATTERN = "(?m)^"
_CHAR_SPLIT_PATTERN = ""
_FIRST_LINE_PATTERN = ".*"

# Split text into segments without breaking a `uses: name@version`, and extract the action names from a segment.
_USES_SPLIT_PATTERN = r"(?<![\w.@-])(?=uses: )"
_ACTION_NAME_PATTERN = r"(?<=uses: )(?=([^@\s]*)@)"


def target(mode: Mode) -> Column:
    """Return the column holding a mention's target: the commit SHA when pinning, otherwise the latest version."""
    return F.col("commit_sha" if mode == Mode.PIN else "latest_version")


def patched_files(
    files: DataFrame, mentions: DataFrame, mode: Mode, method: Method = Method.EXACT
) -> DataFrame:
    """Return the files changed by the mentions, with ``old_content``, ``edit_count`` and ``new_content``.

    The exact method replaces only the version at each mention's position. The textual method replaces every
    ``uses: name@version`` in the file, including in comments and where the version is a prefix of a longer one.
    """
    editable_mentions = mentions.where(target(mode) != "")
    if method == Method.EXACT:
        edits = _group_edits_by_line(editable_mentions, mode)
        patch_result = _apply_positional_edits(F.col("content"), F.col("edits"))
    else:
        edits = _group_replacements_by_file(editable_mentions, mode)
        patch_result = _apply_replacements(F.col("content"), F.col("edits"))

    matched_files = join_file_contents(files, save(edits))
    # Filter inside the generator so each file is rewritten once; a WHERE clause would evaluate the rewrite again.
    changed_results = F.filter(
        F.array(patch_result),
        lambda patched: patched["new_content"] != F.col("content"),
    )
    return matched_files.select(
        *FILE_KEY, F.col("content").alias("old_content"), F.inline(changed_results)
    )


def join_file_contents(files: DataFrame, file_records: WriteResult) -> DataFrame:
    """Join per-file records to their YAML file contents, filtering out all other files at scan time.

    A Bloom filter does this in one pass. If there are too many keys for one, row addresses are looked up first instead.
    Deduplication runs with a bounded number of files per task, in a separate stage so it shares no memory with the join.
    """
    yaml_files = filter_yaml_files(files)
    if (
        file_records.row_count > prefilter.max_filter_keys()
        and addresses.supports_row_addresses(yaml_files)
    ):
        prefiltered_files = addresses.semi_join_by_address(
            yaml_files, file_records.rows, FILE_KEY
        )
    else:
        prefiltered_files = prefilter.bloom_prefilter(
            yaml_files, file_records.rows, FILE_KEY, file_records.row_count
        )
    # Spark estimates size from disk and edits compress well, so without the hint it would broadcast hundreds of megabytes.
    matched_files = prefiltered_files.join(
        (
            file_records.rows.hint("merge")
            if file_records.row_count > _FILES_PER_TASK
            else file_records.rows
        ),
        FILE_KEY,
    )
    # Partition by content too; otherwise Spark could reuse the join's shuffle and coalesce its partitions again.
    return repartition_by_row_count(
        matched_files, [*FILE_KEY, "content"], file_records.row_count, _FILES_PER_TASK
    ).distinct()


def _patch_result(edit_count: Column, new_content: Column) -> Column:
    return F.struct(edit_count.alias("edit_count"), new_content.alias("new_content"))


def _pin_comment(mode: Mode) -> Column:
    """Return a trailing comment with the original tag when pinning, otherwise an empty string."""
    return F.concat(F.lit(" #"), "detected_version") if mode == Mode.PIN else F.lit("")


def _group_replacements_by_file(mentions: DataFrame, mode: Mode) -> DataFrame:
    """Group replacements by file and then by action, sorted by action name."""
    uses_prefix = F.concat(F.lit("uses: "), "action_name", F.lit("@"))
    edit = F.struct(
        "line_number",
        F.concat(uses_prefix, "detected_version").alias("old"),
        F.concat(uses_prefix, target(mode), _pin_comment(mode)).alias("new"),
    )
    return _collect_sorted_edits(
        mentions.select(*FILE_KEY, "action_name", edit.alias("edit")),
        "action_name",
        "of_action",
    )


def _apply_replacements(content: Column, edits: Column) -> Column:
    """Apply to each segment only the edits for the actions it contains. An edit counts if it changes any segment."""

    def build_state(changed_by: Column, text: Column) -> Column:
        return F.struct(changed_by.alias("changed_by"), text.alias("text"))

    def apply_edit(acc: Column, edit: Column) -> Column:
        text = acc["text"]
        previous_changed_by = acc["changed_by"]
        is_applicable = text.contains(edit["old"]) & (edit["old"] != edit["new"])
        changed_by = F.when(
            is_applicable, F.array_append(previous_changed_by, edit["line_number"])
        ).otherwise(previous_changed_by)
        return build_state(changed_by, F.replace(text, edit["old"], edit["new"]))

    def rewrite_segment(segment: Column) -> Column:
        action_names = F.array_distinct(
            F.regexp_extract_all(segment, F.lit(_ACTION_NAME_PATTERN), 1)
        )
        matching_edits = F.transform(
            action_names,
            lambda name: _binary_search(edits, "action_name", name)["of_action"],
        )
        sorted_edits = F.sort_array(F.flatten(F.array_compact(matching_edits)))
        return F.aggregate(
            sorted_edits, build_state(F.array().cast("array<int>"), segment), apply_edit
        )

    def merge_segments(segments: Column) -> Column:
        return _patch_result(
            F.size(F.array_distinct(F.flatten(segments["changed_by"]))),
            F.array_join(segments["text"], ""),
        )

    return let(
        F.transform(F.split(content, _USES_SPLIT_PATTERN), rewrite_segment),
        merge_segments,
    )


def _binary_search(entries: Column, field: str, value: Column) -> Column:
    """Binary search an array sorted by ``field`` and return the entry matching ``value``, or null if there is none."""

    def advance(place: Column, stride: Column) -> Column:
        return F.when(
            F.get(entries, place + stride)[field] <= value, place + stride
        ).otherwise(place)

    def get_matching_entry(place: Column) -> Column:
        return F.when(F.get(entries, place)[field] == value, F.get(entries, place))

    return F.aggregate(
        F.lit([2**power for power in reversed(range(27))]),
        F.lit(0),
        advance,
        get_matching_entry,
    )


def _group_edits_by_line(mentions: DataFrame, mode: Mode) -> DataFrame:
    """Group edits by file and then by line, sorted by ``start``: the line number for a line, the column for an edit."""
    edit = F.struct(
        F.col("start_column").alias("start"),
        F.col("detected_version").alias("old"),
        target(mode).alias("new"),
        _pin_comment(mode).alias("comment"),
    )
    edits = mentions.select(
        *FILE_KEY, F.col("line_number").alias("start"), edit.alias("edit")
    )
    return _collect_sorted_edits(edits, "start", "on_line")


def _collect_sorted_edits(edits: DataFrame, place: str, name: str) -> DataFrame:
    """Collect a sorted ``edits`` array per file in one shuffle, pairing each ``place`` value with its sorted edits."""
    grouped_edits = (
        edits.repartition(*FILE_KEY)
        .groupBy(*FILE_KEY, place)
        .agg(F.sort_array(F.collect_list("edit")).alias(name))
    )
    return grouped_edits.groupBy(*FILE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(place, name))).alias("edits")
    )


def _apply_positional_edits(content: Column, edits: Column) -> Column:
    """Apply edits in time linear in file size by splitting the file at edited lines, and those lines at each edit."""
    edited = _edit_segments(content, _LINE_SPLIT_PATTERN, edits, _edit_first_line)
    return let(edited, lambda result: _patch_result(result["count"], result["text"]))


def _edit_first_line(segment: Column, edit: Column) -> Column:
    def rewrite_line(line: Column) -> Column:
        remainder = F.substr(segment, F.length(line) + 1)
        edited = _edit_segments(
            line, _CHAR_SPLIT_PATTERN, edit["on_line"], _edit_first_version
        )
        return let(
            edited,
            lambda result: _edited_segment(
                result["count"], F.concat(result["text"], result["comments"], remainder)
            ),
        )

    return let(F.regexp_extract(segment, _FIRST_LINE_PATTERN, 0), rewrite_line)


def _edit_first_version(segment: Column, edit: Column) -> Column:
    """Replace the version after the first @. Skip it if it does not match literally, e.g. in an escaped string."""
    at_position = F.instr(segment, "@")
    edited = F.concat(
        F.left(segment, at_position),
        edit["new"],
        F.substr(segment, at_position + F.length(edit["old"]) + 1),
    )
    is_applicable = (at_position > 0) & F.substr(segment, at_position + 1).startswith(
        edit["old"]
    )
    return F.when(
        is_applicable, _edited_segment(F.lit(1), edited, edit["comment"])
    ).otherwise(_edited_segment(F.lit(0), segment))


def _edit_segments(
    text: Column,
    split_pattern: str,
    edits: Column,
    apply_edit: Callable[[Column, Column], Column],
) -> Column:
    """Apply each edit to the segment between its start and the next edit's start, then concatenate the segments."""

    def edit_or_keep(segment: Column, edit: Column) -> Column:
        return F.when(edit.isNull(), _edited_segment(F.lit(0), segment)).otherwise(
            apply_edit(segment, edit)
        )

    def merge_segments(edited_segments: Column) -> Column:
        count = F.aggregate(edited_segments["count"], F.lit(0), lambda acc, x: acc + x)
        return _edited_segment(
            count,
            F.array_join(edited_segments["text"], ""),
            F.array_join(edited_segments["comments"], ""),
        )

    segments = let(
        F.split(text, split_pattern),
        lambda tokens: _build_segments(tokens, edits["start"]),
    )
    return let(
        F.zip_with(segments, F.array_prepend(edits, F.lit(None)), edit_or_keep),
        merge_segments,
    )


def _build_segments(tokens: Column, start_positions: Column) -> Column:
    """Concatenate tokens (lines or characters) into a leading segment plus one segment per 1-based start position."""

    def build_segment(start: Column, end: Column) -> Column:
        # Avoid ``slice``, which copies the whole array on every call.
        segment_tokens = F.transform(
            F.sequence(start - 1, end - 2), lambda index: F.get(tokens, index)
        )
        return F.when(end > start, F.array_join(segment_tokens, "")).otherwise("")

    return F.zip_with(
        F.array_prepend(start_positions, 1),
        F.array_append(start_positions, F.size(tokens) + 1),
        build_segment,
    )


def _edited_segment(
    count: Column, text: Column, comments: Column | None = None
) -> Column:
    """Build a struct of the edit count, the edited text and any comments still to be appended to the line."""
    pending_comments = F.lit("") if comments is None else comments
    return F.struct(
        count.alias("count"), text.alias("text"), pending_comments.alias("comments")
    )

"""Render patched files as unified diffs, which are compact, readable, and fail to apply on conflicting changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.names import FILE_KEY

# Git splits lines only on line feeds, marks a missing trailing newline, and escapes these characters in paths.
_LINE_START = "(?md)^"
_NO_NEWLINE_MARKER = "\n\\ No newline at end of file\n"
_PATH_ESCAPES = {"\\": "\\\\", '"': '\\"', "\t": "\\t", "\n": "\\n"}


def build_unified_diffs(patched_files: DataFrame) -> DataFrame:
    """Each file's ``diff`` for ``git apply --unidiff-zero``. Edits add no lines, so old and new lines pair up."""
    old_lines, new_lines = (
        F.split(content_col, _LINE_START)
        for content_col in ("old_content", "new_content")
    )
    changes = F.zip_with(
        old_lines,
        new_lines,
        lambda old, new: F.when(
            old != new,
            F.concat(_format_diff_line("-", old), _format_diff_line("+", new)),
        ),
    )
    hunks = F.transform(
        changes,
        lambda change, index: F.when(
            change.isNotNull(),
            F.format_string("@@ -%1$d +%1$d @@\n%2$s", index + 1, change),
        ),
    )
    path = F.col("file_path")
    for character, escaped in _PATH_ESCAPES.items():
        path = F.replace(path, F.lit(character), F.lit(escaped))
    header = F.format_string('--- "a/%1$s"\n+++ "b/%1$s"\n', path)
    return patched_files.select(
        *FILE_KEY, "edit_count", F.concat(header, F.array_join(hunks, "")).alias("diff")
    )


def _format_diff_line(prefix: str, line: Column) -> Column:
    return F.concat(
        F.lit(prefix),
        line,
        F.when(line.endswith("\n"), "").otherwise(_NO_NEWLINE_MARKER),
    )

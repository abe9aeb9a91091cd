"""Pure-Python reference implementation of the audit, from scan to proposals. Catalogs come from the queries' SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter

from tests.support.feeds import run_sql
from tests.support.plain_scan import Row

REPO_COL = "repo_full_name"
FILE_KEY = (REPO_COL, "file_path")
LINE_KEY = (*FILE_KEY, "line_number")
MODES = ("upgrade", "pin")
get_file_key = itemgetter(*FILE_KEY)


def group_rows_by(rows: Iterable[Row], *columns: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def index_rows_by(rows: Iterable[Row], *columns: str) -> dict[object, Row]:
    """Index rows by the given columns, keeping the last row for each key."""
    return {itemgetter(*columns)(row): row for row in rows}


def parse_major(version: str | None) -> int | None:
    match = re.fullmatch(r"v*([0-9]+)(\..*)?", version or "", re.DOTALL)
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def get_used_major(usage: Row) -> int | None:
    return (
        parse_major(usage.action_version)
        if (usage.action_version or "").startswith("v")
        else None
    )


def edit_in_place(content: str, usages: list[Row], mode: str) -> tuple[str, int]:
    """Apply version edits by position, using per-line character lists so that column offsets never shift."""
    lines = [list(line) for line in re.split(r"(\r?\n)", content)]
    edit_count = 0
    for usage in usages:
        line, old_ref = lines[2 * (usage.line_number - 1)], usage.detected_version
        start = line.index("@", usage.start_column - 1) + 1
        if line[start : start + len(old_ref)] == list(old_ref):
            new_ref = usage.commit_sha if mode == "pin" else usage.latest_version
            line[start : start + len(old_ref)] = [new_ref] + [""] * (len(old_ref) - 1)
            line.append(f" #{old_ref}" if mode == "pin" else "")
            edit_count += 1
    return "".join(map("".join, lines)), edit_count


def replace_text(content: str, usages: list[Row], mode: str) -> tuple[str, int]:
    revisions = [content]
    for usage in usages:
        prefix = f"uses: {usage.action_name}@"
        old_ref = usage.detected_version
        new_ref = (
            f"{usage.commit_sha} #{old_ref}" if mode == "pin" else usage.latest_version
        )
        revisions.append((prefix + new_ref).join(revisions[-1].split(prefix + old_ref)))
    return revisions[-1], sum(map(str.__ne__, revisions, revisions[1:]))


def _format_bullet(usage: Row, mode: str) -> str:
    verb, new_ref = (
        ("Pinned", usage.commit_sha[:7])
        if mode == "pin"
        else ("Updated", usage.latest_version)
    )
    return f"- {verb} `{usage.action_name}` from `{usage.detected_version}` to `{new_ref}` in `{usage.file_path}`"

"""Schemas and keys of the audit's stored tables."""

from __future__ import annotations

from workflow_audit.settings import Method
from workflow_audit.sources.store import Table

STRING = "STRING"
INT = "INT"
BIGINT = "BIGINT"
BOOLEAN = "BOOLEAN"
TIMESTAMP = "TIMESTAMP"

_REPO = {"repo_full_name": STRING}
_FILE = _REPO | {"file_path": STRING}
_LINE = _FILE | {"line_number": INT}
_POSITION = _LINE | {"start_column": INT}
_USAGE = _POSITION | {
    "action_raw": STRING,
    "action_name": STRING,
    "action_path": STRING,
    "action_version": STRING,
}
_RELEASE = {"latest_version": STRING, "latest_major_version": STRING}
_FLAG = (
    {"action_name": STRING, "action_version": STRING}
    | _RELEASE
    | {"is_outdated": BOOLEAN}
)
_RECORD = {"source": STRING, "record_id": BIGINT, "position": INT}
_REJECT = _RECORD | {"reason": STRING, "raw": STRING}
_TAG = {"action_name": STRING, "tag": STRING}
_PATCH = _FILE | {"edit_count": INT, "new_content": STRING}
_RUN = {"run_time": TIMESTAMP, "mode": STRING}

# Catalogs

REPOS = Table(
    "repos",
    {
        **_REPO,
        "clone_url": STRING,
        "stars": INT,
        "archived": BOOLEAN,
        "pushed_at": TIMESTAMP,
        "fork": BOOLEAN,
        "size": INT,
        "default_branch": STRING,
        "checked_at": TIMESTAMP,
    },
    key=tuple(_REPO),
    stage="load-repos",
)
REPO_QUARANTINE = Table(
    "repo_quarantine", _REJECT, key=tuple(_RECORD), stage="load-repos"
)
ACTIONS = Table(
    "actions",
    {
        "name": STRING,
        "owner": STRING,
        "repo": STRING,
        "stars": INT,
        **_RELEASE,
        "commit_sha": STRING,
        "checked_at": TIMESTAMP,
    },
    key=("name",),
    stage="load-actions",
)
VERSIONED_ACTIONS = Table(
    "versioned_actions",
    {
        "action_name": STRING,
        "name": STRING,
        "stars": INT,
        **_RELEASE,
        "listing_count": BIGINT,
    },
    key=("action_name",),
    stage="load-actions",
)
ACTION_QUARANTINE = Table(
    "action_quarantine", _REJECT, key=tuple(_RECORD), stage="load-actions"
)
ACTION_TAGS = Table(
    "action_tags", _TAG | {"commit_sha": STRING}, key=tuple(_TAG), stage="load-tags"
)
TAG_LOOKUPS = Table(
    "tag_lookups",
    {
        "action_name": STRING,
        "stars": INT,
        "latest_version": STRING,
        "responded": BOOLEAN,
    },
    key=("action_name",),
    stage="plan-tag-lookups",
)
FETCH_LIST = Table(
    "fetch_list",
    {
        "forced": BOOLEAN,
        **_REPO,
        "clone_url": STRING,
        "stars": INT,
        "checkout_folder": STRING,
    },
    key=tuple(_REPO),
    stage="plan-fetch",
)

# Scans

_FILE_METADATA = {
    "status": STRING,
    "job_count": INT,
    "update_ecosystems": "ARRAY<STRING>",
}
_USES_FIELDS = "line_number: INT, start_column: INT, action_raw: STRING, comment_tag: STRING, after_non_string: BOOLEAN"

FINDINGS = Table(
    "findings",
    _USAGE | {"comment_tag": STRING, "is_first_of_file": BOOLEAN} | _FILE_METADATA,
    key=tuple(_POSITION),
    stage="scan",
    replaced_by=tuple(_REPO),
)
USAGES = Table(
    "usages", _USAGE, key=tuple(_POSITION), stage="scan", replaced_by=tuple(_REPO)
)
OUTLINES = Table(
    "outlines",
    {"content_digest": "BINARY"}
    | _FILE_METADATA
    | {"uses": f"ARRAY<STRUCT<{_USES_FIELDS}>>"},
    key=("content_digest",),
    stage="scan-changes",
)
SCANNED_CHECKOUTS = Table(
    "scanned_checkouts",
    _REPO | {"delivery": STRING, "written_at": TIMESTAMP},
    key=(*_REPO, "delivery"),
    stage="scan-changes",
    replaced_by=tuple(_REPO),
)
OUTDATED = Table("outdated", _POSITION | _FLAG, key=tuple(_POSITION), stage="flag")
FIRST_LINE_USAGES = Table(
    "first_line_usages",
    _FILE
    | {
        "action_raw": STRING,
        "action_name": STRING,
        "action_version": STRING,
        "line_number": INT,
    },
    key=(*_FILE, "action_raw"),
    stage="scan --method textual",
)
FIRST_LINE_OUTDATED = Table(
    "first_line_outdated",
    _LINE | _FLAG,
    key=tuple(_LINE),
    stage="flag --method textual",
)
USAGE_TABLE_BY_METHOD = {Method.EXACT: USAGES, Method.TEXTUAL: FIRST_LINE_USAGES}
FLAG_TABLE_BY_METHOD = {Method.EXACT: OUTDATED, Method.TEXTUAL: FIRST_LINE_OUTDATED}
MENTIONS = Table(
    "mentions",
    {
        **_LINE,
        "action_name": STRING,
        "detected_version": STRING,
        "latest_version": STRING,
        "is_outdated": BOOLEAN,
        "commit_sha": STRING,
    },
    key=tuple(_LINE),
    stage="store-mentions",
)
USAGE_HISTORY = Table(
    "usage_history",
    {
        **_REPO,
        "action_name": STRING,
        "action_version": STRING,
        "first_snapshot_id": BIGINT,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "snapshot_count": BIGINT,
    },
    key=(*_REPO, "action_name", "action_version", "first_snapshot_id"),
    stage="store-history",
)
REACH_SKETCHES = Table(
    "reach_sketches",
    {
        "action_name": STRING,
        "usage_count": BIGINT,
        "repo_sketch": "BINARY",
        "file_sketch": "BINARY",
    },
    key=("action_name",),
    stage="store-sketches",
)

# Proposals

PATCH_PREVIEW = Table("patch_preview", _PATCH, key=tuple(_FILE), stage="patch")
PATCHED_FILES = Table("patched_files", _RUN | _PATCH, key=tuple(_FILE), stage="propose")
REBASED_FILES = Table(
    "rebased_files",
    {"mode": STRING} | _FILE | {"outcome": STRING} | _PATCH,
    key=tuple(_FILE),
    stage="rebase",
)
OUTCOMES = Table(
    "outcomes",
    _RUN | _REPO | {"mention_count": BIGINT, "file_count": BIGINT, "outcome": STRING},
    key=tuple(_REPO),
    stage="propose",
)
PROPOSALS = Table(
    "proposals",
    {
        **_RUN,
        **_REPO,
        "mention_count": BIGINT,
        "title": STRING,
        "commit_message": STRING,
        "branch_name": STRING,
        "head": STRING,
        "base": STRING,
        "compare_url": STRING,
        "draft": BOOLEAN,
        "part": INT,
        "part_count": INT,
        "files": STRING,
        "text": STRING,
        "body_start": INT,
        "body_length": INT,
        "template": STRING,
    },
    key=(*_REPO, "part"),
    stage="propose",
)
REVIEWS = Table(
    "reviews",
    {
        **_RUN,
        **_REPO,
        "title": STRING,
        "head": STRING,
        "base": STRING,
        "prs_to_review": BIGINT,
        "reason": STRING,
        "uses_template": BOOLEAN,
    },
    key=tuple(_REPO),
    stage="review",
)
EXCLUSIONS = Table(
    "exclusions", _REPO | {"reason": STRING}, key=tuple(_REPO), stage="propose"
)

# Tracking

PR_LEDGER = Table(
    "pr_ledger",
    _REPO
    | {
        "pr_url": STRING,
        "branch_name": STRING,
        "created_at": TIMESTAMP,
        "status": STRING,
        "record_id": BIGINT,
    },
    key=("pr_url",),
    stage="record",
)
TRACKER = Table(
    "tracker", {"line_id": BIGINT, "line": STRING}, key=("line_id",), stage="record"
)
HAND_KEPT_LINES = Table(
    "hand_kept_lines", TRACKER.columns, key=("line_id",), stage="record"
)

# Tables maintained by streaming jobs

LIVE_SNAPSHOTS = Table(
    "live_snapshots",
    _REPO | {"fetched_at": TIMESTAMP, "snapshot_id": BIGINT},
    key=tuple(_REPO),
    stage="stream usages",
)
LIVE_USAGES = Table(
    "live_usages",
    _USAGE | {"snapshot_id": BIGINT},
    key=tuple(_POSITION),
    stage="stream usages",
    replaced_by=tuple(_REPO),
    buckets=16,
)
ALERTS = Table(
    "alerts",
    _REPO
    | {
        "action_name": STRING,
        "detected_version": STRING,
        "latest_version": STRING,
        "snapshot_id": BIGINT,
    },
    key=(*_REPO, "action_name", "detected_version"),
    stage="stream alerts",
)
# The two snapshot streams may run concurrently, so each has its own outline table.
LIVE_OUTLINES = Table(
    "live_outlines", OUTLINES.columns, key=OUTLINES.key, stage="stream usages"
)
ALERT_OUTLINES = Table(
    "alert_outlines", OUTLINES.columns, key=OUTLINES.key, stage="stream alerts"
)
LIVE_TAGS = Table(
    "live_tags",
    _TAG
    | {
        "commit_sha": STRING,
        "first_seen_at": TIMESTAMP,
        "last_seen_at": TIMESTAMP,
        "has_moved": BOOLEAN,
    },
    key=tuple(_TAG),
    stage="stream tags",
)
LIVE_ELIGIBLE = Table(
    "live_eligible",
    _REPO | {"stars": INT, "pushed_at": TIMESTAMP, "seen_at": TIMESTAMP},
    key=tuple(_REPO),
    stage="stream eligible",
)
LIVE_QUARANTINE = Table(
    "live_quarantine", _REJECT, key=tuple(_RECORD), stage="stream eligible"
)
LIVE_STATUSES = Table(
    "live_statuses",
    {"pr_url": STRING, "status": STRING, "observed_at": TIMESTAMP, "check_id": BIGINT},
    key=("pr_url",),
    stage="stream statuses",
)
DAILY_CHECKS = Table(
    "daily_checks",
    {"day": "DATE", "status": STRING, "check_count": BIGINT, "pr_count": BIGINT},
    key=("day", "status"),
    stage="stream daily-checks",
)
LIVE_COMPETITORS = Table(
    "live_competitors",
    _REPO | {"pr_number": BIGINT, "blocks_upgrade": BOOLEAN, "blocks_pin": BOOLEAN},
    key=(*_REPO, "pr_number"),
    stage="stream blocked",
)
LIVE_BLOCKED = Table(
    "live_blocked",
    _REPO
    | {
        "blocks_upgrade": BOOLEAN,
        "blocks_pin": BOOLEAN,
        "upgrade_pr": BIGINT,
        "pin_pr": BIGINT,
    },
    key=tuple(_REPO),
    stage="stream blocked",
)

# Tables created when a store is initialized; the others are created when their job first runs.
CORE_TABLES = (
    REPOS,
    ACTIONS,
    ACTION_TAGS,
    USAGES,
    OUTDATED,
    MENTIONS,
    PR_LEDGER,
    EXCLUSIONS,
)

TABLES_BY_NAME = {
    table.name: table for table in tuple(globals().values()) if isinstance(table, Table)
}

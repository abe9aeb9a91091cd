"""Expressions for repository and action names, ``uses`` references, and the code host's well-known paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workflow_audit.functions.text import null_if_empty

# Key columns for a repository, a file and a usage.
REPO_COL = "repo_full_name"
FILE_KEY = [REPO_COL, "file_path"]
POSITION_KEY = [*FILE_KEY, "line_number", "start_column"]

WORKFLOW_FOLDER = ".github/workflows/"
UPDATE_BOT_CONFIG = ".github/updates.yml"
MANIFEST_NAMES = ("action.yml", "action.yaml")

_REMOTE_USES_PATTERN = r"(?s)\A[\w-]+/[\w.-]+(?:/[^@]+)?@."


def owner_of(name: Column | str) -> Column:
    return F.substring_index(name, "/", 1)


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def full_name(owner: Column | str, repo: Column | str) -> Column:
    return F.concat(owner, F.lit("/"), repo)


def checkout_folder(name: Column | str) -> Column:
    """Return a repository's folder name in the flat checkout layout."""
    return F.translate(name, "/", "_")


def is_yaml(path: Column) -> Column:
    return path.endswith(".yml") | path.endswith(".yaml")


def is_workflow_path(path: Column) -> Column:
    return path.startswith(WORKFLOW_FOLDER) & is_yaml(path)


def is_action_reference(uses: Column) -> Column:
    """Check whether a value matches owner/repo@version or owner/repo/path@version, as the functions below assume."""
    return uses.rlike(_REMOTE_USES_PATTERN)


def strip_version(uses: Column) -> Column:
    return F.substring_index(uses, "@", 1)


def action_name(uses: Column) -> Column:
    return F.substring_index(strip_version(uses), "/", 2)


def action_path(uses: Column) -> Column:
    return null_if_empty(F.substr(strip_version(uses), F.length(action_name(uses)) + 2))


def action_version(uses: Column) -> Column:
    return F.substr(uses, F.instr(uses, "@") + 1)

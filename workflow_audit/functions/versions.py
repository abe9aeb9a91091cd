"""Version expressions.

Release tags are parsed strictly, so that a prerelease is never proposed. Versions in workflows are parsed leniently,
so that ``v2.1-beta`` is still detected as behind ``v4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workflow_audit.functions.text import null_if_empty

_STABLE_PATTERN = r"\Av?([0-9]+)(?:\.[0-9]+)*+\z"
_LENIENT_MAJOR_PATTERN = r"\Av*([0-9]+)(?:\.|\z)"
_FULL_VERSION_PATTERN = r"\Av?([0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9})\z"
_COMMIT_SHA_PATTERN = r"\A[0-9a-fA-F]{40}\z"
_FLOATING_TAG_PATTERN = r"\Av[0-9]+\z"


def release_major(tag: Column | str) -> Column:
    """Return ``v`` plus a stable release tag's major version, as written: v3 for 3.1, null for v2.1-beta."""
    return F.concat(
        F.lit("v"), null_if_empty(F.regexp_extract(tag, _STABLE_PATTERN, 1))
    )


def parse_major(version: Column | str) -> Column:
    """Parse the number between any leading ``v`` and the first dot. Returns null if non-numeric or beyond 64 bits."""
    return null_if_empty(F.regexp_extract(version, _LENIENT_MAJOR_PATTERN, 1)).try_cast(
        "bigint"
    )


def is_comparable(version: Column | str) -> Column:
    """Check whether a version starts with ``v``. A bare number could be a branch or a short commit SHA."""
    return F.startswith(version, F.lit("v"))


def comparable_major(version: Column | str) -> Column:
    return F.when(is_comparable(version), parse_major(version))


def is_major_behind(version: Column | str, latest: Column | str) -> Column:
    """Check whether a version is at least one major behind ``latest``. Returns false, not null, if not comparable."""
    return F.coalesce(comparable_major(version) < parse_major(latest), F.lit(False))


def parse_full_version(version: Column | str) -> Column:
    """Parse major.minor.patch into an integer array, which sorts numerically. Returns null for other formats."""
    return F.split(
        null_if_empty(F.regexp_extract(version, _FULL_VERSION_PATTERN, 1)), r"\."
    ).cast("array<int>")


def is_stable(version: Column | str) -> Column:
    return F.rlike(version, F.lit(_STABLE_PATTERN))


def is_commit_sha(version: Column | str) -> Column:
    return F.rlike(version, F.lit(_COMMIT_SHA_PATTERN))


def is_floating(tag: Column | str) -> Column:
    """Check whether a tag is a major-only tag, like v4, which publishers move with every release."""
    return F.rlike(tag, F.lit(_FLOATING_TAG_PATTERN))

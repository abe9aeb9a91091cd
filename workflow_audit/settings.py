"""Configuration for an audit run: run time, policy lists, and how workflows are modified."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum


class Mode(StrEnum):
    """How a proposal updates an outdated action."""

    UPGRADE = "upgrade"
    PIN = "pin"


class Method(StrEnum):
    """How usages are located and edited.

    ``EXACT`` uses the positions reported by the YAML parser. ``TEXTUAL`` maps each usage to the first line that
    mentions its action and edits by plain text replacement, as line-oriented tools do; it exists to reproduce
    their findings.
    """

    EXACT = "exact"
    TEXTUAL = "textual"


@dataclass(frozen=True)
class Settings:
    """All parameters that, together with the input data, determine a run's result. No job reads the system clock.

    Attributes:
        run_time: The logical timestamp of the run. A naive datetime is treated as UTC.
        store_dir: The directory of tables written by earlier stages. If unset, inputs are derived from landed feeds.
        host_url: The code host's base URL, without a trailing slash.
        operator_login: The account that opens the pull requests.
        branch_prefix: The first segment of proposal branch names.
        excluded_repos: Repositories that are never scanned.
        denied_repos: Repositories that are scanned but get no proposal.
        denied_actions: Actions that are never changed, e.g. because their next major version has breaking changes.
        active_months: Only repositories pushed to within this many months are scanned.
        top_repos: The number of entries in the repository ranking.
        top_actions: The number of entries in the action ranking.
        part_bytes: The approximate size in bytes of the changes and file names in each stored part of a proposal.
        reuse_outlines: Whether the snapshot streams cache parsed outlines by content digest. Each batch is then
            read twice, but only cache misses are parsed. Does not affect results.
    """

    run_time: datetime
    store_dir: str | None = None
    host_url: str = "https://github.com"
    operator_login: str = "audit-bot"
    branch_prefix: str = "audit"
    excluded_repos: tuple[str, ...] = ()
    denied_repos: tuple[str, ...] = ()
    denied_actions: tuple[str, ...] = ()
    active_months: int = 6
    top_repos: int = 10_000
    top_actions: int = 9_900
    part_bytes: int = 60_000
    reuse_outlines: bool = False

    def __post_init__(self) -> None:
        aware_run_time = (
            self.run_time if self.run_time.tzinfo else self.run_time.replace(tzinfo=UTC)
        )
        object.__setattr__(self, "run_time", aware_run_time.astimezone(UTC))
        for field in ("excluded_repos", "denied_repos", "denied_actions"):
            names = getattr(self, field)
            if isinstance(names, str):
                raise TypeError(
                    f"{field} must be a list of names, not the text {names!r}"
                )
            object.__setattr__(self, field, tuple(names))

    @property
    def activity_cutoff(self) -> datetime:
        """The start of the UTC day ``active_months`` before the run, clamped to the end of a shorter month."""
        year, month = divmod(
            self.run_time.year * 12 + self.run_time.month - 1 - self.active_months, 12
        )
        last_day = calendar.monthrange(year, month + 1)[1]
        return datetime(year, month + 1, min(self.run_time.day, last_day), tzinfo=UTC)


# Settings for the example code host, used by the named queries by default.
EXAMPLE_SETTINGS = Settings(
    run_time=datetime(2026, 2, 19, tzinfo=UTC),
    host_url="https://forge.example",
    excluded_repos=("quenlov/mirror",),
    denied_repos=("quenlov/locked",),
    denied_actions=("ovrinq/labels",),
)

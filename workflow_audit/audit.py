"""Resolve the input tables of an audit from the store or the landing zone."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from workflow_audit.functions.names import REPO_COL
from workflow_audit.operators import (
    actions,
    ledger,
    outdated,
    pull_requests,
    repos,
    scan,
    tags,
)
from workflow_audit.session import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    apply_defaults,
)
from workflow_audit.settings import Method, Mode, Settings
from workflow_audit.sources import tables
from workflow_audit.sources.landing import LandingReader
from workflow_audit.sources.store import Store, Table


class MissingInput(RuntimeError):
    """Raised when a stage runs before the upstream stage that produces its input."""


class Audit:
    """Provides the input DataFrames for jobs and reports.

    If ``settings.store_dir`` is set, catalogs, usages and flags are read from the store, and a missing table raises
    an error naming the stage to run. Otherwise they are derived from the landed feeds on first access and cached.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, settings: Settings):
        self.spark = apply_defaults(spark)
        self.landing = LandingReader(spark, str(landing_dir))
        self.settings = settings
        self.store = Store(spark, settings.store_dir) if settings.store_dir else None
        self._derived: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def with_scratch_store(
        cls, spark: SparkSession, landing_dir: str, settings: Settings
    ) -> Audit:
        """Create an audit whose stages share their tables through a new temporary store."""
        return cls(
            spark,
            landing_dir,
            replace(settings, store_dir=create_scratch_dir(spark, "store")),
        )

    def reopened(self) -> Audit:
        """Return a new audit that includes newly landed data. An existing audit keeps its first view of each feed."""
        return Audit(self.spark, self.landing.root, self.settings)

    @cached_property
    def search_entries(self) -> DataFrame:
        return repos.search_entries(self.landing.read("repo_search_pages"))

    @property
    def repos(self) -> DataFrame:
        return self._stored_or(tables.REPOS, lambda: materialize(self.landed_repos))

    @property
    def landed_repos(self) -> DataFrame:
        return repos.catalog(self.search_entries, self.settings.run_time)

    @property
    def eligible_repos(self) -> DataFrame:
        return self.repos.where(repos.is_eligible(self.settings))

    @cached_property
    def listings(self) -> DataFrame:
        return actions.listings(self.landing.read("marketplace_pages"))

    @cached_property
    def details(self) -> DataFrame:
        return actions.parse_details(self.landing.read("marketplace_details"))

    @cached_property
    def landed_actions(self) -> DataFrame:
        return actions.build_catalog(
            self.listings, self.details, self.settings.run_time
        )

    @property
    def actions(self) -> DataFrame:
        return self._stored_or(tables.ACTIONS, lambda: self.landed_actions)

    @property
    def versioned_actions(self) -> DataFrame:
        return self._stored_or(
            tables.VERSIONED_ACTIONS,
            lambda: materialize(actions.select_stable_releases(self.actions)),
        )

    @property
    def tags(self) -> DataFrame:
        def derive() -> DataFrame:
            return materialize(
                tags.catalog(self.landing.read("tag_responses"), self.versioned_actions)
            )

        return self._stored_or(tables.ACTION_TAGS, derive)

    @cached_property
    def files(self) -> DataFrame:
        return self.landing.read("repo_files")

    def scan_eligible(self, scanner: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Run one of the scan operators over the YAML files of the eligible repositories."""
        return scan.scan_by_keys(
            self.eligible_repos.select(REPO_COL),
            scan.filter_yaml_files(self.files),
            scanner,
        )

    @property
    def findings(self) -> DataFrame:
        return self._stored_or_scanned(tables.FINDINGS, scan.findings)

    @property
    def usages(self) -> DataFrame:
        return self._stored_or(
            tables.USAGES,
            lambda: scan.usages(self.findings).select(*scan.USAGE_COLUMNS),
        )

    @property
    def first_line_usages(self) -> DataFrame:
        return self._stored_or_scanned(tables.FIRST_LINE_USAGES, scan.first_line_usages)

    def scan_for_both_methods(self) -> None:
        """Compute the usages for both methods from a single parse, instead of parsing every file once per method."""
        if self.store is not None:
            return
        parsed_files = materialize(self.scan_eligible(scan.with_outline_and_hits))

        def cache_table(
            table: Table, derive: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return self._stored_or(table, lambda: materialize(derive(parsed_files)))

        run_concurrently(
            self.spark,
            partial(cache_table, tables.FINDINGS, scan.findings_from),
            partial(cache_table, tables.FIRST_LINE_USAGES, scan.first_line_usages_from),
        )

    def usages_by(self, method: Method) -> DataFrame:
        return self.usages if method == Method.EXACT else self.first_line_usages

    def usages_and_releases(self, method: Method = Method.EXACT) -> list[DataFrame]:
        """Return the usages and the versioned actions. They are independent, so they are built concurrently."""
        return run_concurrently(
            self.spark, lambda: self.usages_by(method), lambda: self.versioned_actions
        )

    def flags(self, method: Method = Method.EXACT) -> DataFrame:
        def derive() -> DataFrame:
            return outdated.flags(*self.usages_and_releases(method), method)

        return self._stored_or(tables.FLAG_TABLE_BY_METHOD[method], derive)

    def mentions(
        self, mode: Mode = Mode.UPGRADE, method: Method = Method.EXACT
    ) -> DataFrame:
        """Return the outdated usages that may be changed, with their commit SHAs in pin mode."""
        if mode == Mode.PIN and self.store is None:
            run_concurrently(
                self.spark, lambda: self.usages_by(method), lambda: self.tags
            )
        mentions_df = outdated.mentions(
            self.flags(method), self.closed_repos, self.settings
        )
        return (
            outdated.with_commits(mentions_df, self.tags)
            if mode == Mode.PIN
            else mentions_df
        )

    @property
    def closed_repos(self) -> DataFrame:
        """The repository names in ``exclusions``. Not deduplicated, to avoid a shuffle."""
        landed = self.landing.deliveries("pr_exclusions").read_if_any(
            f"{REPO_COL} STRING"
        )
        return (
            landed
            if self.store is None
            else landed.union(self.store.read(tables.EXCLUSIONS).select(REPO_COL))
        )

    @property
    def exclusions(self) -> DataFrame:
        """The repositories excluded from proposals: the stored exclusions plus those landed from earlier runs."""
        landed = self.landing.read_if_landed("pr_exclusions")
        if self.store is None or not self.store.is_loaded(tables.EXCLUSIONS):
            return landed
        stored = self.store.read(tables.EXCLUSIONS)
        return stored.unionByName(landed.join(stored, REPO_COL, "anti"))

    @property
    def pull_request_feeds(self) -> tuple[DataFrame, DataFrame]:
        return self.landing.read("pull_requests"), self.landing.read(
            "pull_request_files"
        )

    @cached_property
    def blocked_repos(self) -> DataFrame:
        flagged_prs = pull_requests.flag_competing_prs(
            *self.pull_request_feeds, self.settings.operator_login
        )
        return pull_requests.blocked_repos(flagged_prs)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.landing.read("repo_snapshots")

    @property
    def snapshot_usages(self) -> DataFrame:
        return scan.snapshot_usages(self.snapshots)

    @cached_property
    def checks(self) -> DataFrame:
        return self.landing.read("pr_status_checks")

    @property
    def ledger(self) -> DataFrame:
        return self._stored_or(
            tables.PR_LEDGER,
            lambda: ledger.get_latest_saves(self.landing.read("pr_records")),
        )

    @property
    def refreshed_ledger(self) -> DataFrame:
        return ledger.apply_statuses(
            self.ledger, ledger.get_latest_statuses(self.checks), self.settings
        )

    @property
    def tracker_lines(self) -> DataFrame:
        """The stored tracker lines, falling back to the landed ones. Empty on a new installation, which has neither."""
        if self.store is not None and self.store.is_loaded(tables.TRACKER):
            return self.store.read(tables.TRACKER)
        return self.landing.read_if_landed("tracker_lines")

    def stored(self, table: Table) -> DataFrame:
        if not self.store.is_loaded(table):
            raise MissingInput(
                f"The store at {self.store.root} has no {table.name} yet. Run `{table.stage}` first."
            )
        return self.store.read(table)

    def _stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        """Read a table from the store, if any, or derive it once. Concurrent callers block on a per-table lock."""
        if self.store is not None:
            return self.stored(table)
        with self._locks.setdefault(table.name, threading.Lock()):
            if table.name not in self._derived:
                self._derived[table.name] = derive()
        return self._derived[table.name]

    def _stored_or_scanned(
        self, table: Table, scanner: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self._stored_or(table, lambda: materialize(self.scan_eligible(scanner)))

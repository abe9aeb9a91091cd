"""Command-line interface: one subcommand per job, plus subcommands for streams and named queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from workflow_audit.audit import Audit, MissingInput
from workflow_audit.functions.names import REPO_COL
from workflow_audit.jobs import (
    catalogs,
    compaction,
    cycle,
    full_run,
    ingest,
    proposing,
    scanning,
    tracking,
)
from workflow_audit.jobs.result import JobResult
from workflow_audit.operators.keyed import DuplicateKeyError
from workflow_audit.plans.registry import named_queries
from workflow_audit.session import create_session, save
from workflow_audit.settings import Method, Mode, Settings
from workflow_audit.sources import tables, usage_json
from workflow_audit.sources.landing import LandingReader
from workflow_audit.sources.store import Store
from workflow_audit.streaming import catalogs as catalog_streams
from workflow_audit.streaming import pull_requests as pull_request_streams
from workflow_audit.streaming import snapshots as snapshot_streams
from workflow_audit.streaming.runner import TriggerConfig

STREAMS = {
    "usages": snapshot_streams.follow_usages,
    "alerts": snapshot_streams.raise_alerts,
    "tags": catalog_streams.follow_tags,
    "eligible": catalog_streams.follow_eligible_repos,
    "statuses": pull_request_streams.follow_statuses,
    "daily-checks": pull_request_streams.count_daily_checks,
    "blocked": pull_request_streams.follow_blocked_repos,
}

# Command-specific options, keyed by the name of the job parameter that receives them.
OPTIONS = {
    "mode": {
        "type": Mode,
        "choices": list(Mode),
        "default": Mode.UPGRADE,
        "help": "what to do to outdated actions",
    },
    "method": {
        "type": Method,
        "choices": list(Method),
        "default": Method.EXACT,
        "help": "how to find and edit them",
    },
    "limit": {"type": int, "help": "keep only this many, by stars"},
    "refresh": {
        "action": "store_true",
        "help": "also reload the actions that have stored tags",
    },
    "force": {
        "action": "store_true",
        "help": "also list the repositories that have a checkout",
    },
    "declined": {
        "help": "a text file of repositories, one per line, to close without a proposal"
    },
    "rebased": {
        "action": "store_true",
        "help": "first carry the edits over to each repository's newest snapshot",
    },
    "answers": {
        "required": True,
        "help": "a Parquet table of repo_full_name and answer; only y or Y accepts",
    },
    "source": {"required": True, "help": "the file or folder to read"},
    "target": {"required": True, "help": "the folder to write, which must not exist"},
    "flat": {
        "action": "store_true",
        "help": "the folders are named owner_repo, not owner/repo",
    },
    "arrays": {
        "action": "store_true",
        "help": "write files of one JSON array each, not JSON Lines",
    },
    "interval": {
        "help": "keep running and look for new files this often, like '5 minutes'"
    },
    "files_per_batch": {
        "type": int,
        "help": "read at most this many landed files per batch",
    },
    "output": {
        "help": "write the result to this new folder as Parquet, instead of showing its first rows"
    },
}


def _init(audit: Audit, store: Store) -> dict:
    """Create the store's tables, or migrate existing ones to the current schema."""
    return {"tables": catalogs.init_store(store)}


def _ingest_json(audit: Audit, store: Store, source: str) -> dict:
    """Append new records from JSON Lines folders to the feeds."""
    return {
        feed: result.counts
        for feed, result in ingest.ingest_json(source, audit.landing).items()
    }


def _ingest_checkouts(audit: Audit, store: Store, source: str, flat: bool) -> JobResult:
    """Ingest a directory of checkouts into the file feed, replacing those repositories' earlier files."""
    return ingest.ingest_checkouts(source, audit.landing, audit.repos if flat else None)


def _process_delivery(audit: Audit, store: Store, source: str) -> JobResult:
    """Ingest a folder of feeds, update the catalogs, tags, usages and flags, and plan the next fetches."""
    return cycle.process_delivery(
        audit, ingest.read_delivery(LandingReader(audit.spark, source))
    )


def _compact_checkouts(audit: Audit, store: Store) -> dict:
    """Compact the file feed by dropping superseded checkouts, and list the paths that can then be deleted."""
    compacted = compaction.compact_checkouts(audit.landing)
    return compacted.counts | {
        "paths_to_delete": [path for (path,) in compacted.rows.toLocalIterator()]
    }


def _sync_ledger(audit: Audit, store: Store, source: str) -> dict:
    """Ingest new records from JSON Lines folders, then sync the ledger, exclusions and tracker."""
    return (
        _ingest_json(audit, store, source) | tracking.sync_ledger(audit, store).counts
    )


def _merge_repos(audit: Audit, store: Store) -> JobResult:
    """Upsert the landed search results into the repository catalog, keeping unmatched repositories."""
    return catalogs.merge_repos(audit.landed_repos, store)


def _export_usages(
    audit: Audit, store: Store, target: str, method: Method, arrays: bool
) -> dict:
    """Write the usages as JSON."""
    write = usage_json.write_arrays if arrays else usage_json.write_lines
    write(audit.usages_by(method), target)
    return {"usages": audit.usages_by(method).count()}


def _import_usages(
    audit: Audit, store: Store, source: str, method: Method
) -> JobResult:
    """Overwrite the stored usages with those in a folder of JSON files."""
    return scanning.import_usages(source, store, method)


def _store_mentions(audit: Audit, store: Store) -> JobResult:
    """Upsert the current mentions, with their commits, into the mentions table."""
    return scanning.store_mentions(audit.mentions(Mode.PIN), store)


def _propose(
    audit: Audit,
    store: Store,
    mode: Mode,
    method: Method,
    declined: str | None,
    rebased: bool,
) -> JobResult:
    """Draft one pull request per repository, and exclude all processed repositories from further proposals."""
    declined_repos = (
        audit.spark.read.text(declined).toDF(REPO_COL) if declined else None
    )
    return proposing.propose(audit, store, mode, method, declined_repos, rebased)


def _review(
    audit: Audit, store: Store, answers: str, mode: Mode, method: Method
) -> JobResult:
    """Store the pull requests that the operator accepts, and exclude all other processed repositories."""
    return proposing.review(
        audit, store, audit.spark.read.parquet(answers), mode, method
    )


def _import_tracker(audit: Audit, store: Store, source: str) -> JobResult:
    """Import a manually maintained Markdown tracker."""
    return tracking.import_tracker(source, store)


def _run(audit: Audit, store: Store, mode: Mode, method: Method) -> JobResult:
    """Run all stages from the catalogs to the proposals. Pass the same --run-time again to resume."""
    return full_run.run_audit(audit, mode, method)


def _stream(
    audit: Audit,
    store: Store,
    name: str,
    files_per_batch: int | None,
    interval: str | None,
) -> dict:
    """Update a streaming table from the landed files, either once or continuously."""
    return {
        "rows": STREAMS[name](
            audit, store, TriggerConfig(files_per_batch, interval)
        ).count()
    }


def _export(audit: Audit, store: Store, name: str, target: str) -> dict:
    """Export a stored table's current rows to a folder of plain Parquet."""
    return {"rows": save(audit.stored(tables.TABLES_BY_NAME[name]), target).row_count}


def _query(audit: Audit, store: Store | None, name: str, output: str | None) -> dict:
    """Run a named query on the stored tables if --store is given, otherwise on the landed feeds."""
    result_df = named_queries()[name](audit.spark, audit.landing.root, audit.settings)
    saved = save(result_df, output)
    if output is None:
        saved.rows.show(truncate=60)
    return {"rows": saved.row_count}


# Maps each command to its job function and the options it takes in addition to the audit and the store.
COMMANDS = {
    "init": (_init,),
    "ingest-json": (_ingest_json, "source"),
    "ingest-checkouts": (_ingest_checkouts, "source", "flat"),
    "take-delivery": (_process_delivery, "source"),
    "compact-checkouts": (_compact_checkouts,),
    "validate": (catalogs.validate,),
    "load-repos": (catalogs.load_repos, "limit"),
    "merge-repos": (_merge_repos,),
    "load-actions": (catalogs.load_actions, "limit"),
    "load-tags": (catalogs.load_tags, "refresh"),
    "plan-fetch": (catalogs.plan_fetch, "force"),
    "plan-tag-lookups": (catalogs.plan_tag_lookups,),
    "scan": (scanning.scan_checkouts, "method"),
    "scan-changes": (scanning.scan_changes,),
    "prune-outlines": (scanning.prune_outlines,),
    "export-usages": (_export_usages, "target", "method", "arrays"),
    "import-usages": (_import_usages, "source", "method"),
    "flag": (scanning.flag_outdated, "method"),
    "store-mentions": (_store_mentions,),
    "store-history": (scanning.store_history,),
    "store-sketches": (scanning.store_sketches,),
    "patch": (proposing.patch_files, "mode", "method"),
    "rebase": (proposing.rebase_edits, "mode"),
    "propose": (_propose, "mode", "method", "declined", "rebased"),
    "review": (_review, "answers", "mode", "method"),
    "record": (tracking.record,),
    "sync-ledger": (_sync_ledger, "source"),
    "import-tracker": (_import_tracker, "source"),
    "refresh-ledger": (tracking.refresh_ledger,),
    "refresh-tracker": (tracking.refresh_tracker,),
    "append-tracker": (tracking.append_tracker,),
    "render-tracker": (tracking.render_tracker,),
    "run": (_run, "mode", "method"),
    "stream": (_stream, "name", "files_per_batch", "interval"),
    "export": (_export, "name", "target"),
    "query": (_query, "name", "output"),
}
_STORE_OPTIONAL_COMMANDS = (
    "ingest-json",
    "ingest-checkouts",
    "compact-checkouts",
    "export-usages",
    "query",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its counts as JSON. On missing or invalid input, print an error and return 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("workflow_audit").setLevel(logging.INFO)
    audit = Audit(
        SparkSession.getActiveSession() or create_session(),
        args.landing,
        _resolve_settings(args),
    )
    try:
        result = args.job(
            audit, audit.store, **{name: getattr(args, name) for name in args.options}
        )
    except (MissingInput, DuplicateKeyError, NotADirectoryError) as error:
        print(error, file=sys.stderr)
        return 2
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(
            f"{error.getCondition()}: {', '.join(error.getMessageParameters().values())}",
            file=sys.stderr,
        )
        return 2
    print(json.dumps(result.counts if isinstance(result, JobResult) else result))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="workflow-audit", description="Find, fix and track outdated CI actions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    name_choices = {
        "stream": list(STREAMS),
        "export": list(tables.TABLES_BY_NAME),
        "query": sorted(named_queries()),
    }
    for name, (job, *options) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job, options=options)
        command.add_argument(
            "--landing", required=name != "init", help="the folder of landed feeds"
        )
        command.add_argument(
            "--store",
            required=name not in _STORE_OPTIONAL_COMMANDS,
            help="the folder of stored tables",
        )
        command.add_argument("--settings", type=Path, help="a TOML file of settings")
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="the run's instant; by default, now",
        )
        for option in options:
            if option == "name":
                command.add_argument(
                    option,
                    choices=name_choices[name],
                    metavar="NAME",
                    help="one of %(choices)s",
                )
            else:
                command.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Load the settings file and apply command-line overrides."""
    overrides = {"run_time": args.run_time, "store_dir": args.store}
    try:
        from_file = tomllib.loads(args.settings.read_text()) if args.settings else {}
        return Settings(
            **{"run_time": datetime.now(UTC)}
            | from_file
            | {k: v for k, v in overrides.items() if v}
        )
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise SystemExit(
            f"Cannot use the settings in {args.settings}: {error}"
        ) from error

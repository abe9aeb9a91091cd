"""Build the repository catalog from search pages and select the repositories to fetch and scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.control import evaluate_once, first_matching_case
from workflow_audit.functions.names import REPO_COL, checkout_folder, owner_of
from workflow_audit.functions.times import parse_timestamp
from workflow_audit.operators import quarantine
from workflow_audit.operators.keyed import latest_by_key
from workflow_audit.settings import Settings

ARRIVAL_ORDER = ["fetched_at", "page_id", "index"]


def search_entries(pages: DataFrame) -> DataFrame:
    """Explode search pages into one typed row per entry. ``reason`` names the first invalid field, or is null."""
    item = F.col("item")
    entries = pages.select(
        "fetched_at", "page_id", F.posexplode("items").alias("index", "item")
    ).select(
        *ARRIVAL_ORDER,
        "item",
        item["full_name"].alias(REPO_COL),
        "item.clone_url",
        item["stargazers_count"].alias("stars"),
        "item.archived",
        evaluate_once(pushed_at=parse_timestamp(item["pushed_at"])),
        "item.fork",
        "item.size",
        F.coalesce(item["default_branch"], F.lit("main")).alias("default_branch"),
    )
    reason = first_matching_case(
        full_name=F.isnull(REPO_COL),
        clone_url=F.isnull("clone_url"),
        stargazers_count=F.isnull("stars") | (F.col("stars") < 1),
        archived=F.isnull("archived"),
        pushed_at=F.isnull("pushed_at"),
        fork=F.isnull("fork"),
        size=F.isnull("size"),
    )
    return entries.withColumn("reason", reason)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry for each repository. Pages and crawls overlap, so most have duplicates."""
    return latest_by_key(
        entries.where(F.isnull("reason")).drop("item", "reason"),
        [REPO_COL],
        ARRIVAL_ORDER,
    )


def catalog(entries: DataFrame, checked_at: datetime) -> DataFrame:
    return (
        get_latest_entries(entries)
        .drop(*ARRIVAL_ORDER)
        .withColumn("checked_at", F.lit(checked_at))
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    return quarantine.get_rejected_records(
        entries, "repo_search", "page_id", F.col("index") + 1, F.to_json("item")
    )


def is_eligible(settings: Settings) -> Column:
    """Check whether a repository should be scanned: recently active and not archived, a fork or excluded in settings."""
    return (
        F.col("archived").eqNullSafe(False)
        & F.col("fork").eqNullSafe(False)
        & (F.col("pushed_at") >= F.lit(settings.activity_cutoff))
        & ~F.col(REPO_COL).isin(*settings.excluded_repos)
    )


def get_top_by_stars(df: DataFrame, name_col: str, limit: int) -> DataFrame:
    """Return the top catalog rows by stars, with ``star_rank``. The ranking window processes at most ``limit`` rows."""
    sort_order = [F.desc("stars"), F.asc(name_col)]
    return (
        df.orderBy(*sort_order)
        .limit(limit)
        .withColumn("star_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def get_fetched_repos(files: DataFrame) -> DataFrame:
    """Return the repositories that have a checkout. Reads only one column of the corpus."""
    return files.select(REPO_COL).distinct()


def fetch_list(eligible_repos: DataFrame, files: DataFrame, force: bool) -> DataFrame:
    """List the eligible repositories that have no checkout yet, or all of them if ``force`` is set."""
    repos_to_fetch = (
        eligible_repos
        if force
        else eligible_repos.join(get_fetched_repos(files), REPO_COL, "anti")
    )
    return repos_to_fetch.select(
        F.lit(force).alias("forced"),
        REPO_COL,
        "clone_url",
        "stars",
        checkout_folder(REPO_COL).alias("checkout_folder"),
    )


def count_repos_per_folder(repos: DataFrame) -> DataFrame:
    """Return each repository's flat-layout folder and how many repositories share it (e.g. a_b/c and a/b_c collide)."""
    folders = repos.select(
        REPO_COL,
        checkout_folder(REPO_COL).alias("checkout_folder"),
        owner_of(REPO_COL).alias("owner"),
    )
    # Colliding names are unique and differ only in slash position, so the name length bounds the window partition size.
    return folders.withColumn(
        "sharing_repos", F.count("*").over(Window.partitionBy("checkout_folder"))
    )

"""Resolve action tags to commits and track how they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.control import first_matching_case
from workflow_audit.functions.names import REPO_COL
from workflow_audit.functions.text import null_if_empty
from workflow_audit.operators.keyed import latest_by_key, lookup_join, union_all
from workflow_audit.operators.ordered import agg_preceding, with_running_aggregates

TAG_KEY = ["action_name", "tag"]
RESPONSE_ORDER = ["fetched_at", "response_id"]
ARRIVAL_ORDER = [*RESPONSE_ORDER, "index"]
PAGE_SIZE = 100


def extract_observations(responses: DataFrame) -> DataFrame:
    """Explode tag lists, keeping the entries that have both a name and a commit SHA."""
    entries = responses.select(
        "action_name", *RESPONSE_ORDER, F.posexplode("tags").alias("index", "entry")
    )
    observations = entries.select(
        "action_name",
        F.col("entry.name").alias("tag"),
        F.col("entry.commit.sha").alias("commit_sha"),
        *ARRIVAL_ORDER,
    )
    return observations.where((F.col("tag") != "") & (F.col("commit_sha") != ""))


def get_current_tags(responses: DataFrame) -> DataFrame:
    """Return the latest observed commit for each tag. Tags missing from later pages are retained."""
    return latest_by_key(
        extract_observations(responses), TAG_KEY, ARRIVAL_ORDER
    ).select(*TAG_KEY, "commit_sha")


def catalog(responses: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the current tags of the given actions."""
    return get_current_tags(responses.join(actions, "action_name", "semi"))


def summarize_tag_history(responses: DataFrame) -> DataFrame:
    """Return each tag's current commit, first and last seen times, and whether it ever moved. Supports streaming."""
    return (
        extract_observations(responses)
        .groupBy(*TAG_KEY)
        .agg(
            F.max_by("commit_sha", F.struct(*ARRIVAL_ORDER)).alias("commit_sha"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            (F.min("commit_sha") != F.max("commit_sha")).alias("has_moved"),
        )
    )


def get_pending_lookups(
    actions: DataFrame, tags: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the actions with no stored tags, flagging those that have any response from the code host."""
    responded_actions = responses.select(
        "action_name", F.lit(True).alias("responded")
    ).distinct()
    return (
        actions.join(tags.select("action_name").distinct(), "action_name", "anti")
        .join(responded_actions, "action_name", "left")
        .select(
            "action_name",
            "stars",
            "latest_version",
            F.isnotnull("responded").alias("responded"),
        )
    )


def compute_pin_progress(
    tags_before: DataFrame,
    tags_after: DataFrame,
    mentions_before: DataFrame,
    mentions_after: DataFrame,
    actions: DataFrame,
    proposed_repos: DataFrame,
) -> DataFrame:
    """Measure how a delivery changed pinning coverage for each action that is versioned or has a tag.

    Counts the action's tags and pinnable mentions (those with a commit) before and after, the tags that moved, and
    the ``proposed_repos`` that pin it. An action is ``pending`` while it has no tags.
    """
    pinnable_before, pinnable_after = (
        df.where(F.isnotnull("commit_sha")) for df in (mentions_before, mentions_after)
    )
    joined_tags = tags_before.withColumnRenamed("commit_sha", "old_sha").join(
        tags_after, TAG_KEY
    )
    metric_frames = {
        "is_versioned": actions,
        "tags_before": tags_before,
        "tags_after": tags_after,
        "moved_count": joined_tags.where("old_sha != commit_sha"),
        "pinnable_before": pinnable_before,
        "pinnable_after": pinnable_after,
        "proposed_repos": pinnable_after.select("action_name", REPO_COL)
        .distinct()
        .join(proposed_repos, REPO_COL, "semi"),
    }
    metric_rows = union_all(
        df.select("action_name", F.lit(True).alias(name))
        for name, df in metric_frames.items()
    )
    counts = metric_rows.groupBy("action_name").agg(
        *(F.count(name).alias(name) for name in metric_frames)
    )
    return counts.where("is_versioned + tags_after > 0").select(
        "action_name",
        "tags_before",
        "tags_after",
        "moved_count",
        (F.col("tags_after") == 0).alias("pending"),
        "pinnable_before",
        "pinnable_after",
        "proposed_repos",
    )


def resolve_lookups(responses: DataFrame) -> DataFrame:
    """Resolve each single-tag lookup to a commit SHA.

    Looking up an annotated tag returns the tag object's SHA, which a workflow cannot be pinned to. Annotated tags
    and failed lookups fall back to the tag list.
    """
    target = F.col("lookup.object")
    lookups = responses.where(F.isnotnull("lookup.tag")).select(
        "action_name",
        "lookup.tag",
        *RESPONSE_ORDER,
        F.when(target["type"] == "commit", null_if_empty(target["sha"])).alias(
            "looked_up"
        ),
    )
    source = first_matching_case(
        lookup=F.isnotnull("looked_up"), tag_list=F.isnotnull("commit_sha")
    ).otherwise("none")
    return (
        latest_by_key(lookups, TAG_KEY, RESPONSE_ORDER)
        .join(get_current_tags(responses), TAG_KEY, "left")
        .select(
            *TAG_KEY,
            F.coalesce("looked_up", "commit_sha").alias("commit_sha"),
            source.alias("source"),
        )
    )


def find_crawl_gaps(responses: DataFrame) -> DataFrame:
    """Find actions whose tag list has missing pages or may have more pages, and the page to resume from.

    The first missing page is either page 1 or follows a fetched page, so each response emits those two candidates.
    This avoids enumerating every page number up to the last.
    """
    page = F.col("page").cast("bigint")
    is_full = F.coalesce(F.array_size("tags") >= PAGE_SIZE, F.lit(False))
    pages = responses.where(page >= 1).withColumn(
        "seen", F.struct(*RESPONSE_ORDER, is_full.alias("full"))
    )
    candidate_pages = (
        pages.withColumn("number", F.explode(F.array(F.lit(1), page, page + 1)))
        .groupBy("action_name", "number")
        .agg(
            F.max(F.when(F.col("number") == page, F.col("seen")))["full"].alias("full")
        )
    )
    fetched_page = F.when(F.isnotnull("full"), F.col("number"))
    crawl_stats = candidate_pages.groupBy("action_name").agg(
        F.max(fetched_page).cast("int").alias("last_page"),
        (F.max(fetched_page) - F.count("full")).cast("int").alias("missing_pages"),
        F.max_by("full", fetched_page).alias("ends_full"),
        F.min(F.when(F.isnull("full"), F.col("number"))).alias("resume_page"),
    )
    return crawl_stats.where((F.col("missing_pages") > 0) | F.col("ends_full"))


def find_moved_tags(responses: DataFrame, usages: DataFrame) -> DataFrame:
    """Return one row per observed change in a tag's commit, with the number of repositories that use the tag."""
    per_response = latest_by_key(
        extract_observations(responses), [*TAG_KEY, *RESPONSE_ORDER], ["index"]
    ).drop("index")
    with_previous = with_running_aggregates(
        per_response,
        TAG_KEY,
        RESPONSE_ORDER,
        previous=agg_preceding(F.max, F.struct(*RESPONSE_ORDER, "commit_sha")),
    )
    repo_counts = usages.groupBy(
        "action_name", F.col("action_version").alias("tag")
    ).agg(F.count_distinct(REPO_COL).alias("exposed_repos"))
    return lookup_join(
        with_previous.where(F.col("commit_sha") != F.col("previous.commit_sha")),
        repo_counts,
        TAG_KEY,
    ).select(
        *TAG_KEY,
        "response_id",
        F.col("fetched_at").alias("seen_at"),
        F.col("previous.commit_sha").alias("old_sha"),
        F.col("commit_sha").alias("new_sha"),
        versions.is_floating("tag").alias("floating"),
        F.zeroifnull("exposed_repos").alias("exposed_repos"),
    )

"""Build the action catalog, with the latest release of each action, from marketplace listings and their details."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions import versions
from workflow_audit.functions.control import evaluate_once, first_matching_case
from workflow_audit.functions.json_text import STRICT_JSON_OPTIONS, object_keys
from workflow_audit.functions.names import full_name
from workflow_audit.operators import quarantine
from workflow_audit.operators.keyed import latest_by_key, lookup_join

# Leaf fields are VARIANT to preserve their JSON types. With STRING, a numeric owner 7 would be coerced to "7".
BODY_SCHEMA = """
    payload STRUCT<
        action: STRUCT<stars: VARIANT>,
        repository: STRUCT<owner: VARIANT, name: VARIANT>,
        releaseData: STRUCT<latestRelease: STRUCT<tagName: VARIANT>>>"""


def parse_details(details: DataFrame) -> DataFrame:
    """Parse each detail response into a typed row. ``reason`` holds the rejection reason, or null if it is valid."""
    parsed_columns = evaluate_once(
        keys=object_keys("body"),
        document=F.from_json("body", BODY_SCHEMA, STRICT_JSON_OPTIONS),
    )
    typed_columns = evaluate_once(
        owner=_extract_variant_field("repository.owner", "STRING", "string"),
        repo=_extract_variant_field("repository.name", "STRING", "string"),
        stars=_extract_variant_field("action.stars", "BIGINT", "int"),
        latest_version=_extract_variant_field(
            "releaseData.latestRelease.tagName", "STRING", "string"
        ),
    )
    parsed_details = details.select("*", parsed_columns).select(
        *details.columns, "keys", typed_columns
    )
    reason = first_matching_case(
        malformed=F.isnull("keys"),
        error=F.array_contains("keys", "error"),
        owner=F.isnull("owner"),
        repo=F.isnull("repo"),
        stars=F.isnull("stars"),
    )
    derived_columns = {
        "latest_major_version": versions.release_major("latest_version"),
        "reason": reason,
    }
    return parsed_details.withColumns(derived_columns).drop("keys")


def listings(pages: DataFrame) -> DataFrame:
    """Explode marketplace pages into one row per listing."""
    entries = pages.select(
        "fetched_at", "page_id", F.posexplode("results").alias("index", "listing")
    )
    return entries.select("*", "listing.name", "listing.slug")


def build_catalog(
    listings_df: DataFrame, details: DataFrame, checked_at: datetime
) -> DataFrame:
    """Join listings to their latest valid details and keep the latest matched listing per display name."""
    detail_columns = [
        "owner",
        "repo",
        "stars",
        "latest_version",
        "latest_major_version",
    ]
    valid_details = details.where(F.isnull("reason")).select(
        "slug", "fetched_at", "response_id", *detail_columns
    )
    latest_details = latest_by_key(
        valid_details, ["slug"], ["fetched_at", "response_id"]
    ).select("slug", *detail_columns)
    joined = lookup_join(
        listings_df.where(F.isnotnull("name")).drop("listing"),
        latest_details,
        "slug",
        "inner",
    )
    return latest_by_key(joined, ["name"], ["fetched_at", "page_id", "index"]).select(
        "name",
        *detail_columns,
        F.lit(None).cast("string").alias("commit_sha"),
        F.lit(checked_at).alias("checked_at"),
    )


def find_rejects(listings_df: DataFrame, details: DataFrame) -> DataFrame:
    """Return rejected records for invalid details and for listings missing a name, a slug or valid details."""
    valid_slugs = (
        details.where(F.isnull("reason"))
        .select("slug", F.lit(True).alias("has_detail"))
        .distinct()
    )
    reason = first_matching_case(
        name=F.isnull("name"), slug=F.isnull("slug"), no_detail=F.isnull("has_detail")
    )
    validated_listings = lookup_join(listings_df, valid_slugs, "slug").withColumn(
        "reason", reason
    )
    return quarantine.get_rejected_records(
        details, "action_detail", "response_id", F.lit(0), F.col("body")
    ).unionByName(
        quarantine.get_rejected_records(
            validated_listings,
            "action_listing",
            "page_id",
            F.col("index") + 1,
            F.to_json("listing"),
        )
    )


def select_stable_releases(actions: DataFrame) -> DataFrame:
    """Return one stable release per owner/repo, the key that workflows use to reference an action.

    If a repository has several listings, keep the one with the most stars.
    """
    release = F.struct("name", "stars", "latest_version", "latest_major_version")
    sort_key = F.struct(-F.col("stars").cast("bigint"), "name")
    return (
        actions.where(F.isnotnull("latest_major_version"))
        .groupBy(full_name("owner", "repo").alias("action_name"))
        .agg(
            F.min_by(release, sort_key).alias("winner"),
            F.count("*").alias("listing_count"),
        )
        .select("action_name", "winner.*", "listing_count")
    )


def _extract_variant_field(path: str, json_type: str, sql_type: str) -> Column:
    value = F.col(f"document.payload.{path}")
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(sql_type))

"""DuckDB SQL equivalents of the catalog queries, using the example settings and views named after the feeds."""

SEARCH_ENTRIES = r"""
SELECT *, CASE
    WHEN item.full_name IS NULL THEN 'full_name'
    WHEN item.clone_url IS NULL THEN 'clone_url'
    WHEN coalesce(item.stargazers_count, 0) < 1 THEN 'stargazers_count'
    WHEN item.archived IS NULL THEN 'archived'
    WHEN pushed_at IS NULL THEN 'pushed_at'
    WHEN item.fork IS NULL THEN 'fork'
    WHEN item.size IS NULL THEN 'size' END AS reason
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(item.pushed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]\d\d:\d\d)')
        THEN try_cast(item.pushed_at AS TIMESTAMPTZ) END AS pushed_at
    FROM (
        SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM repo_search_pages))
"""

NEWEST_SEARCH_ENTRIES = f"""
SELECT item.full_name AS repo_full_name, item.clone_url, item.stargazers_count AS stars, item.archived, pushed_at,
    item.fork, item.size, coalesce(item.default_branch, 'main') AS default_branch, fetched_at
FROM ({SEARCH_ENTRIES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY item.full_name ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
"""

REPO_CATALOG = f"""
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2026-02-19 00:00:00+00' AS checked_at FROM ({NEWEST_SEARCH_ENTRIES})
"""

ELIGIBLE_SEARCH_ENTRIES = f"""
SELECT * FROM ({NEWEST_SEARCH_ENTRIES})
WHERE NOT archived AND NOT fork AND repo_full_name <> 'quenlov/mirror'
    AND pushed_at >= TIMESTAMPTZ '2025-08-19 00:00:00+00'
"""

ELIGIBLE_REPOS = f"SELECT repo_full_name, clone_url, stars, pushed_at FROM ({ELIGIBLE_SEARCH_ENTRIES})"

TOP_REPOS = f"""
SELECT repo_full_name, (row_number() OVER (ORDER BY stars DESC, repo_full_name))::INT AS star_rank, stars
FROM ({REPO_CATALOG}) QUALIFY star_rank <= 10000
"""

PENDING_REPOS = f"""
WITH wanted AS (
    SELECT repo_full_name, clone_url, stars, replace(repo_full_name, '/', '_') AS checkout_folder
    FROM ({ELIGIBLE_REPOS}))
SELECT true AS forced, * FROM wanted
UNION ALL
SELECT false, * FROM wanted ANTI JOIN repo_files USING (repo_full_name)
"""

CHECKOUT_FOLDER_COLLISIONS = f"""
SELECT repo_full_name, replace(repo_full_name, '/', '_') AS checkout_folder,
    split_part(repo_full_name, '/', 1) AS owner,
    count(*) OVER (PARTITION BY replace(repo_full_name, '/', '_')) AS sharing_repos
FROM ({REPO_CATALOG}) QUALIFY sharing_repos > 1
"""

PARSED_DETAILS = """
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN list_contains(json_keys(doc), 'error') THEN 'error'
    WHEN owner IS NULL THEN 'owner'
    WHEN repo IS NULL THEN 'repo'
    WHEN stars IS NULL THEN 'stars' END AS reason
FROM (
    SELECT *,
        CASE WHEN json_type(doc, '$.payload.repository.owner') = 'VARCHAR'
            THEN doc ->> '$.payload.repository.owner' END AS owner,
        CASE WHEN json_type(doc, '$.payload.repository.name') = 'VARCHAR'
            THEN doc ->> '$.payload.repository.name' END AS repo,
        CASE WHEN json_type(doc, '$.payload.action.stars') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.payload.action.stars' AS INT) END AS stars,
        CASE WHEN json_type(doc, '$.payload.releaseData.latestRelease.tagName') = 'VARCHAR'
            THEN doc ->> '$.payload.releaseData.latestRelease.tagName' END AS latest_version
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM marketplace_details))
"""

LISTINGS = """
SELECT page_id, fetched_at, position, entry.name, entry.slug
FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS position FROM marketplace_pages)
"""

ACTION_CATALOG = rf"""
SELECT name, owner, repo, stars, latest_version,
    CASE WHEN regexp_full_match(latest_version, 'v?\d+(\.\d+)*')
        THEN 'v' || regexp_extract(latest_version, '\d+') END AS latest_major_version,
    TIMESTAMPTZ '2026-02-19 00:00:00+00' AS checked_at
FROM ({LISTINGS}) AS listing
JOIN (
    SELECT * FROM ({PARSED_DETAILS}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, response_id DESC) = 1) USING (slug)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY listing.fetched_at DESC, page_id DESC, position DESC) = 1
"""

TOP_ACTIONS = f"""
SELECT name, (row_number() OVER (ORDER BY stars DESC, name))::INT AS star_rank, owner || '/' || repo AS action_name,
    stars, latest_version, latest_major_version
FROM ({ACTION_CATALOG}) QUALIFY star_rank <= 9900
"""

VERSIONED_ACTIONS = f"""
SELECT action_name, name, stars, latest_version, latest_major_version,
    count(*) OVER (PARTITION BY action_name) AS listing_count
FROM (SELECT *, owner || '/' || repo AS action_name FROM ({ACTION_CATALOG}) WHERE latest_major_version IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY action_name ORDER BY stars DESC, name) = 1
"""

REJECTED_RECORDS = f"""
WITH details AS ({PARSED_DETAILS})
SELECT DISTINCT * FROM (
    SELECT 'repo_search' AS source, page_id AS record_id, position::INT AS position, reason FROM ({SEARCH_ENTRIES})
    UNION ALL
    SELECT 'action_detail', response_id, 0, reason FROM details
    UNION ALL
    SELECT 'action_listing', page_id, position::INT, CASE
        WHEN name IS NULL THEN 'name'
        WHEN slug IS NULL THEN 'slug'
        WHEN slug NOT IN (SELECT slug FROM details WHERE reason IS NULL) THEN 'no_detail' END
    FROM ({LISTINGS}))
WHERE reason IS NOT NULL
"""

TAG_OBSERVATIONS = """
SELECT action_name, entry.name AS tag, entry.commit.sha AS commit_sha, fetched_at, response_id, position
FROM (SELECT *, unnest(tags) AS entry, generate_subscripts(tags, 1) AS position FROM tag_responses)
WHERE entry.name <> '' AND entry.commit.sha <> ''
"""

CURRENT_TAGS = f"""
SELECT action_name, tag, commit_sha FROM ({TAG_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY action_name, tag ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
"""

TAG_CATALOG = f"SELECT * FROM ({CURRENT_TAGS}) SEMI JOIN ({VERSIONED_ACTIONS}) USING (action_name)"

PENDING_TAG_LOOKUPS = f"""
SELECT action_name, stars, latest_version, action_name IN (SELECT action_name FROM tag_responses) AS responded
FROM ({VERSIONED_ACTIONS}) ANTI JOIN ({CURRENT_TAGS}) USING (action_name)
"""

RESOLVED_TAG_REFS = f"""
SELECT action_name, tag, coalesce(looked_up, listed.commit_sha) AS commit_sha,
    CASE WHEN looked_up IS NOT NULL THEN 'lookup' WHEN listed.commit_sha IS NOT NULL THEN 'tag_list'
        ELSE 'none' END AS source
FROM (
    SELECT action_name, lookup.tag,
        CASE WHEN lookup.object.type = 'commit' THEN nullif(lookup.object.sha, '') END AS looked_up
    FROM tag_responses WHERE lookup.tag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY action_name, lookup.tag ORDER BY fetched_at DESC, response_id DESC) = 1)
LEFT JOIN ({CURRENT_TAGS}) AS listed USING (action_name, tag)
"""

TAG_CRAWL_GAPS = """
SELECT action_name, last_page, (last_page - len(pages))::INT AS missing_pages, ends_full,
    list_min([number FOR number IN range(1, len(pages) + 2) IF NOT list_contains(pages, number)]) AS resume_page
FROM (
    SELECT action_name, max(page) AS last_page, list(page) AS pages,
        arg_max(coalesce(len(tags), 0), page) >= 100 AS ends_full
    FROM (
        SELECT * FROM tag_responses WHERE page >= 1
        QUALIFY row_number() OVER (PARTITION BY action_name, page ORDER BY fetched_at DESC, response_id DESC) = 1)
    GROUP BY action_name)
WHERE missing_pages > 0 OR ends_full
"""

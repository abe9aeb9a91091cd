"""DuckDB SQL equivalents of the streaming output tables after all input is processed, using the example settings."""

from workflow_audit.plans.catalogs_sql import ELIGIBLE_SEARCH_ENTRIES, TAG_OBSERVATIONS
from workflow_audit.plans.tracking_sql import CHECKS, LEDGER, NEWEST_CHECKS

LIVE_TAGS = f"""
SELECT action_name, tag, last(seen.commit_sha ORDER BY fetched_at, response_id, position) AS commit_sha,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    count(DISTINCT seen.commit_sha) > 1 AS has_moved
FROM ({TAG_OBSERVATIONS}) AS seen GROUP BY action_name, tag
"""

LIVE_ELIGIBLE = f"SELECT repo_full_name, stars, pushed_at, fetched_at AS seen_at FROM ({ELIGIBLE_SEARCH_ENTRIES})"

LIVE_STATUSES = f"""
SELECT pr_url, repo_full_name, coalesce(newest.status, ledger.status) AS status, observed_at, check_id
FROM ({LEDGER}) AS ledger LEFT JOIN ({NEWEST_CHECKS}) AS newest USING (pr_url)
"""

DAILY_CHECKS = f"""
SELECT day, status, count(*) AS check_count, count(DISTINCT pr_url) AS pr_count FROM ({CHECKS}) GROUP BY day, status
"""

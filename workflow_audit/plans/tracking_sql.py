"""DuckDB SQL equivalents of the ledger and tracker queries, using the example settings."""

from workflow_audit.plans.catalogs_sql import REPO_CATALOG

LEDGER = "SELECT * FROM pr_records QUALIFY row_number() OVER (PARTITION BY pr_url ORDER BY record_id DESC) = 1"

CHECKS = """
SELECT DISTINCT pr_url, observed_at, check_id, (observed_at AT TIME ZONE 'UTC')::DATE AS day,
    CASE WHEN merged THEN 'merged' ELSE coalesce(state, 'unknown') END AS status
FROM pr_status_checks
"""

NEWEST_CHECKS = f"""
SELECT * FROM ({CHECKS}) QUALIFY row_number() OVER (PARTITION BY pr_url ORDER BY observed_at DESC, check_id DESC) = 1
"""

RECORDED_PULL_REQUESTS = f"""
SELECT pr_url, repo_full_name, branch_name, created_at, status,
    repo_full_name NOT IN (SELECT repo_full_name FROM pr_exclusions) AS newly_excluded
FROM ({LEDGER})
"""

REFRESHED_LEDGER = f"""
SELECT pr_url, repo_full_name, created_at,
    CASE WHEN starts_with(branch_name, 'audit/pin-') THEN 'pin' ELSE 'upgrade' END AS mode,
    ledger.status AS old_status, coalesce(newest.status, ledger.status) AS status, observed_at,
    coalesce(newest.status <> ledger.status, false) AS changed
FROM ({LEDGER}) AS ledger LEFT JOIN ({NEWEST_CHECKS}) AS newest USING (pr_url)
"""

TRACKER_ENTRIES = r"""
SELECT line_id, link.url AS pr_url, link.repo AS repo_full_name, try_cast(link.number AS BIGINT) AS pr_number,
    CASE WHEN regexp_full_match(cells[2], '\d{4}-\d\d-\d\d') THEN try_cast(cells[2] AS DATE) END AS created_on,
    nullif(cells[5], '') AS status
FROM (
    SELECT line_id,
        regexp_extract(
            line, '\[.*?\]\((https://forge\.example/([^/]+/[^/]+)/pull/(\d+))\)', ['url', 'repo', 'number']) AS link,
        [regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR cell IN string_split(line, '|')] AS cells
    FROM tracker_lines WHERE regexp_matches(line, '^[\s\pZ]*\|'))
WHERE link.url <> ''
"""

REFRESHED_TRACKER = rf"""
SELECT line_id,
    CASE WHEN changed THEN array_to_string(pieces[:4] || [' ' || status || ' '] || pieces[6:], '|')
        ELSE line END AS new_line,
    changed
FROM (
    SELECT line_id, line, newest.status, string_split(line, '|') AS pieces,
        coalesce(regexp_replace(pieces[5], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> newest.status, false) AS changed
    FROM tracker_lines
    LEFT JOIN ({TRACKER_ENTRIES}) USING (line_id)
    LEFT JOIN ({NEWEST_CHECKS}) AS newest USING (pr_url))
"""

TRACKER_REPORT = f"""
SELECT unnest([1, 2, 3, 4])::BIGINT AS line_number,
    unnest(['# Pull Request Tracker', '', '| Date | Repo | PR | Status |', '|---|---|---|---|']) AS line
UNION ALL
SELECT 4 + row_number() OVER (ORDER BY created_at, pr_url),
    printf('| %s | %s | [%s](%s) | %s |',
        strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d'), repo_full_name, pr_url, pr_url, status)
FROM ({REFRESHED_LEDGER})
"""

TRACKER_DISAGREEMENTS = f"""
SELECT pr_url, CASE
        WHEN ledger.pr_url IS NULL THEN 'not_in_ledger'
        WHEN tracker.pr_url IS NULL THEN 'not_in_tracker'
        WHEN tracker.status IS DISTINCT FROM ledger.status THEN 'status_differs'
        WHEN line_count > 1 THEN 'listed_twice' END AS problem,
    tracker.status AS tracker_status, ledger.status AS ledger_status, coalesce(line_count, 0) AS tracker_line_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY pr_url) AS line_count FROM ({TRACKER_ENTRIES})
    QUALIFY row_number() OVER (PARTITION BY pr_url ORDER BY line_id DESC) = 1) AS tracker
FULL JOIN ({REFRESHED_LEDGER}) AS ledger USING (pr_url)
WHERE problem IS NOT NULL
"""

WEEKLY_OUTCOMES = f"""
SELECT week_start, mode, count(*) AS pr_count,
    count(*) FILTER (status = 'merged') AS merged_count,
    count(*) FILTER (status = 'closed') AS closed_count,
    count(*) FILTER (status = 'open') AS open_count,
    pr_count - merged_count - closed_count - open_count AS other_count,
    merged_count / nullif(merged_count + closed_count, 0) AS merge_rate,
    coalesce(sum(stars) FILTER (status = 'merged' AND nth = 1), 0)::BIGINT AS merged_stars
FROM (
    SELECT *, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start,
        row_number() OVER (PARTITION BY week_start, mode, repo_full_name, status) AS nth
    FROM ({REFRESHED_LEDGER}))
LEFT JOIN ({REPO_CATALOG}) USING (repo_full_name)
GROUP BY week_start, mode
"""

STATUS_PERIODS = f"""
SELECT pr_url, period_number::INT AS period_number, status, min(observed_at) AS started_at,
    lead(min(observed_at)) OVER (PARTITION BY pr_url ORDER BY period_number) AS ended_at, count(*) AS check_count
FROM (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY pr_url ORDER BY observed_at, check_id) AS period_number
    FROM (
        SELECT *,
            status IS DISTINCT FROM lag(status) OVER (PARTITION BY pr_url ORDER BY observed_at, check_id) AS is_first
        FROM ({CHECKS})))
GROUP BY pr_url, period_number, status
"""

DAILY_BACKLOG = f"""
WITH ledger AS (SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS created_on FROM ({LEDGER})),
checks AS (
    SELECT * FROM ({CHECKS}) SEMI JOIN ledger USING (pr_url)
    QUALIFY row_number() OVER (PARTITION BY pr_url, day ORDER BY observed_at DESC, check_id DESC) = 1),
last_day AS (SELECT max(day) FROM (SELECT day FROM checks UNION ALL SELECT created_on FROM ledger)),
existing AS (
    SELECT *, unnest(generate_series(created_on, (FROM last_day), INTERVAL 1 DAY))::DATE AS day FROM ledger)
SELECT day, count(*) FILTER (day = created_on) AS created_count,
    count(*) FILTER (status = 'open') AS open_count,
    count(*) FILTER (status = 'merged') AS merged_count,
    count(*) FILTER (status = 'closed') AS closed_count,
    count(*) - open_count - merged_count - closed_count AS other_count
FROM (
    SELECT existing.day, created_on, coalesce(checks.status, existing.status) AS status
    FROM existing ASOF LEFT JOIN checks ON existing.pr_url = checks.pr_url AND existing.day >= checks.day)
GROUP BY day
"""

# The inner tracker_lines CTE shadows the source table of the same name so the refresh includes the appended lines.
EXTENDED_TRACKER = f"""
WITH extended AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY origin = 'appended', place) AS line_id, line, origin
    FROM (
        SELECT line_id AS place, line, 'existing' AS origin FROM tracker_lines
        UNION ALL
        SELECT line_number, line, 'header' FROM ({TRACKER_REPORT})
        WHERE line_number <= 4 AND NOT EXISTS (FROM tracker_lines)
        UNION ALL
        SELECT record_id, printf('| %s | %s | [%s](%s) | %s |',
            strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d'), repo_full_name, pr_url, pr_url, status) AS written,
            'appended'
        FROM ({LEDGER})
        WHERE pr_url NOT IN (SELECT pr_url FROM ({TRACKER_ENTRIES}))
            AND written NOT IN (SELECT line FROM tracker_lines)))
SELECT line_id AS line_number, new_line AS line, origin, changed AS refreshed
FROM extended JOIN (WITH tracker_lines AS (FROM extended) {REFRESHED_TRACKER}) USING (line_id)
"""

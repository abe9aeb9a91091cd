"""DuckDB SQL equivalents of the open pull request and template queries, using the example settings."""

OPEN_PRS = """
SELECT * FROM pull_requests
QUALIFY row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY fetched_at DESC, sighting_id DESC) = 1
    AND state = 'open'
"""

WORKFLOW_PRS = f"""
SELECT DISTINCT repo_full_name, pr_number, filename AS file_modified, title, html_url, author
FROM ({OPEN_PRS}) JOIN pull_request_files USING (repo_full_name, pr_number)
WHERE starts_with(filename, '.github/workflows/') AND (filename LIKE '%.yml' OR filename LIKE '%.yaml')
"""

OPEN_PR_COUNTS = f"""
SELECT repo_full_name, count(DISTINCT pr_number) AS open_prs,
    count(DISTINCT changing.pr_number) AS workflow_pr_count, count(DISTINCT file_modified) AS workflow_file_count
FROM ({OPEN_PRS}) LEFT JOIN ({WORKFLOW_PRS}) AS changing USING (repo_full_name, pr_number)
GROUP BY repo_full_name
"""

BLOCKED_REPOS = rf"""
SELECT repo_full_name, bool_or(upgrades) AS blocks_upgrade, bool_or(pins) AS blocks_pin,
    min(pr_number) FILTER (upgrades) AS upgrade_pr, min(pr_number) FILTER (pins) AS pin_pr
FROM (
    SELECT repo_full_name, pr_number,
        regexp_replace(lower(coalesce(title, '')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text,
        author IS NOT DISTINCT FROM 'audit-bot' AS own,
        own OR contains(text, 'bump ') OR contains(text, 'chore(deps): update ') AS upgrades,
        own OR (contains(text, 'pin') AND (contains(text, 'sha') OR contains(text, 'hash')))
            OR contains(text, 'commit sha') OR contains(text, 'pin to exact') AS pins
    FROM ({WORKFLOW_PRS}))
WHERE upgrades OR pins
GROUP BY repo_full_name
"""

PR_TEMPLATES = """
SELECT repo_full_name, file_path, nullif(content, '') AS template,
    count(*) OVER (PARTITION BY repo_full_name) AS candidate_count
FROM (
    SELECT DISTINCT * FROM repo_files
    WHERE starts_with(file_path, '.github/') AND lower(file_path) = '.github/pull_request_template.md')
QUALIFY row_number() OVER (PARTITION BY repo_full_name ORDER BY file_path) = 1
"""

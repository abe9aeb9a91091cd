"""DuckDB SQL equivalent of the line-based regex scan. The other scans require a YAML parser."""

from workflow_audit.plans.catalogs_sql import ELIGIBLE_REPOS

USES_LINE_HITS = rf"""
SELECT repo_full_name, file_path, line_number::INT AS line_number, hit.action_name, hit.action_version
FROM (
    SELECT *, regexp_extract(
        line, 'uses:[\t\pZ]+([\w-]+/[\w-]+)@([\w.-]+)', ['action_name', 'action_version']) AS hit
    FROM (
        SELECT repo_full_name, file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT *, regexp_split_to_array(content, '\r\n|[\n\v\f\r\x1c-\x1e\x85\x{{2028}}\x{{2029}}]') AS lines
            FROM (SELECT DISTINCT * FROM repo_files) SEMI JOIN ({ELIGIBLE_REPOS}) USING (repo_full_name)
            WHERE file_path LIKE '%.yml' OR file_path LIKE '%.yaml')))
WHERE hit.action_name <> ''
"""

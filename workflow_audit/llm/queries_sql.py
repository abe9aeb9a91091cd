"""Reference implementations of selected corpus queries in DuckDB SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.n)) AS word
    FROM (FROM runs WHERE NOT is_item) doc JOIN (FROM runs WHERE is_item) item USING (run)
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

# Omits the last column of the secret scan, which also covers the additional secret kinds.
SECRET_COUNTS = r"""
WITH rules(rank, kind, pattern, part, least_length) AS (VALUES
    (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 'value', 6),
    (2, 'access', 'AKIA[A-Z0-9]+', 'all', 20),
    (3, 'hex', '[0-9a-f]+', 'all', 24)
), cut AS (
    SELECT doc_id, rules.*, regexp_extract_all(text, pattern) AS found, regexp_split_to_array(text, pattern) AS gaps
    FROM documents, rules
), matches AS (
    SELECT * EXCLUDE (found, gaps), unnest(found) AS hit, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place
    FROM cut
), spans AS (
    SELECT *, sum(length(gap) + length(hit)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM matches
    QUALIFY length(if(part = 'value', regexp_replace(hit, '^[^:=]*[:=] *["'']?', ''), hit)) >= least_length
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(kind || ':' || (stop - length(hit)) || ':' || stop, ',' ORDER BY stop - length(hit), rank), ''
    )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters(letter) AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E'])
), orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS step,
        coalesce(list_min([instr(filter_order, failed[n]) FOR n IN range(1, length(failed) + 1)]), 6) AS gone_at
    FROM judged JOIN orders ON length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step,
        count(*) FILTER (gone_at > step) AS kept,
        count(*) FILTER (gone_at = step) AS removed,
        count(*) FILTER (gone_at < step AND contains(failed, filter_order[step])) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (gone_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (gone_at = step AND toxic = 1) AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""

"""DuckDB reference queries for the corpus jobs, covering the outputs that need no model."""

import string

_ASCII_LOWER_TEMPLATE = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WHITESPACE_SQL = " || ".join(f"chr({code})" for code in (32, 9, 10, 11, 12, 13))

LINE_DEDUP_REPORT = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, line_no, line, {_ASCII_LOWER_TEMPLATE.format(f"trim(line, {_WHITESPACE_SQL})")} AS key
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split)
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM lines LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

# The verdict is null when no rule matches and the job falls back to host reputation.
URL_RULE_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id, {_ASCII_LOWER_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM urls LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

LICENSE_MENTIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        {_ASCII_LOWER_TEMPLATE.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS parts
    FROM documents
),
words AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS place, unnest(parts) AS word FROM split
),
places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
    END AS label
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(parts)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

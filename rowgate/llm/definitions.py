"""Reference queries, in DuckDB SQL, for the exact outputs of the built-in jobs.

They define the expected results and are not meant to scale. Tests compare job output against them.
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT text_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM texts
), followed AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), windows AS MATERIALIZED (
    SELECT text_no, is_item, id, n, start, run[:n] AS phrase
    FROM followed JOIN lengths ON n <= len(run)
    WHERE NOT is_item OR n = least(n_words, 13)
), hit_words AS (
    SELECT d.text_no, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word_no
    FROM windows d JOIN windows i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
"""

REPETITION_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, * FROM split
), placed AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT text_no, start FROM windows
    WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY text_no, run) > 1
), repeats AS (
    SELECT text_no, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (text_no)
"""

SITE_RULE_MATCHES = r"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
FROM parts
"""

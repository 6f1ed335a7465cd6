"""DuckDB reference queries for testing the exactly computable outputs of :mod:`tablegate.llm.jobs`."""

WORDS_EXPR = r"regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+')"
UNNESTED_WORDS = """(SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)"""
ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BASE_QUALITY_COUNTS = rf"""
WITH docs AS (SELECT doc_id, ifnull(text, '') AS text, {WORDS_EXPR} AS words FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM {UNNESTED_WORDS} QUALIFY three IS NOT NULL),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts (shift)
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       ifnull(repeated, 0) AS n_dup_lines, ifnull(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE
docs AS (
    SELECT doc_id, {WORDS_EXPR} AS words FROM (SELECT doc_id, translate(text, {ASCII_LOWER_ARGS}) AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                                      lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM {UNNESTED_WORDS} QUALIFY place = 0 OR lead(word, 4) OVER onward IS NOT NULL),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

MATCHING_SITE_RULES = f"""
WITH sites (site_host, site_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), {ASCII_LOWER_ARGS}) AS host,
           regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT DISTINCT ON (page_id) page_id, host, path, site_host || site_path AS rule, verdict
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
ORDER BY length(rule) DESC"""

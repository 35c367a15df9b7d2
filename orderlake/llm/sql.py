"""Brute-force DuckDB reference queries used in tests to validate the Spark corpus queries."""

SHINGLE_COMPONENTS = r"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
        FROM worded),
    held AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

REPEATED_BYTES = """
    WITH
    spelled AS MATERIALIZED (
        SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, len(digits) // 2 AS n_bytes
        FROM documents),
    repeated AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, start, md5_number(substr(digits, 2 * start + 1, 800)) AS content
              FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS start FROM spelled))
        QUALIFY count(*) OVER (PARTITION BY content) > 1),
    gaps AS (
        SELECT doc_id, start AS until,
               lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS since
        FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM spelled)),
    kept AS (
        SELECT doc_id, n_bytes, until, since, greatest(until - coalesce(since, 0), 0) AS size,
               substr(digits, 2 * coalesce(since, 0) + 1, 2 * size) AS part
        FROM gaps JOIN spelled USING (doc_id))
    SELECT doc_id, n_bytes, CAST(n_bytes - sum(size) AS BIGINT) AS n_removed,
           count(*) FILTER (until < n_bytes AND (since IS NULL OR size > 0)) AS n_spans,
           sha256(unhex(string_agg(part, '' ORDER BY until))) AS kept_sha256
    FROM kept GROUP BY doc_id, n_bytes"""

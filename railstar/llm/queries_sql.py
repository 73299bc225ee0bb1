"""DuckDB queries that reproduce corpus job results, or their leading columns, where SQL can express them."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS (
    SELECT DISTINCT doc_id,
           translate(array_to_string(words[start:start + 4], ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start
        FROM words WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM (
        SELECT doc_id, start
        FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 2)) AS start FROM words)
        QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1
    ), range(3) steps (step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS = r"""
WITH policy (site, start, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           nullif(regexp_extract(host, '(?:^|\.)((?:[^.]*-)?(?:ads|adult|bets|betting|casino|escort'
               || '|pills|poker|porn|spam|viagra|xxx)(?:-[^.]*)?\..+)', 1), '') AS listed
    FROM pages
)
SELECT page_id, host, path, site || start AS rule,
       coalesce(verdict, if(listed IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, listed, NULL) AS blocklisted_as
FROM urls LEFT JOIN policy ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
"""

"""Reference DuckDB SQL over the standard tables, used to validate the results of some of the queries."""

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
spread AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '')) AS kept_sha256
FROM keyed JOIN spread USING (key)
GROUP BY doc_id
"""

UNSPACED_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
WORDS_SQL = rf"regexp_extract_all(regexp_replace(lower(text), '{UNSPACED_PATTERN}', ' \0 ', 'g'), '[\pL\pM\pN]+')"

BENCHMARK_OVERLAPS_SQL = rf"""
WITH items AS (SELECT DISTINCT item_id, {WORDS_SQL} AS words FROM benchmark),
docs AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
sized AS (
    SELECT item_id, row_number() OVER () AS item, least(len(words), 5) AS width,
           list_distinct([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingles
    FROM items WHERE len(words) > 0
),
item_shingles AS (SELECT item_id, item, len(shingles) AS size, unnest(shingles) AS shingle FROM sized),
doc_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM doc_words
),
doc_shingles AS (SELECT DISTINCT doc_id, run[1:width] AS shingle FROM runs, (SELECT DISTINCT width FROM sized))
SELECT doc_id, item_id, size::INTEGER AS n_shingles, count(*)::INTEGER AS n_shared, count(*) / size AS containment
FROM doc_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, item_id, item, size
HAVING 5 * count(*) >= 4 * size
"""

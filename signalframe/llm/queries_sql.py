"""DuckDB implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D[:punct:]]+'
    ) AS words
    FROM texts
), item_shingles AS (
    SELECT DISTINCT id AS item_id, least(len(words), 5) AS width, array_to_string(words[i:i + 4], ' ') AS shingle
    FROM words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS starts(i)
    WHERE kind = 'item' AND len(words) > 0
), document_shingles AS (
    SELECT DISTINCT id AS doc_id, unnest(
        list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))
    ) AS shingle
    FROM words, (SELECT DISTINCT width FROM item_shingles)
    WHERE kind = 'document'
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM item_shingles
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM document_shingles JOIN sized USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""

SUBSTRING_DEDUP_STATS = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lists
), passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

"""DuckDB reference queries that the tests use to verify some of the corpus reports."""

EXACT_DUPLICATES = """
WITH lowered AS (
    SELECT doc_id,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""

BENCHMARK_NEIGHBOURS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM texts
), terms AS (
    SELECT number, is_item, id,
           unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM numbered
), bags AS MATERIALIZED (
    SELECT number, is_item, id, term, count(*) AS tf FROM terms GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY number) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM bags WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT number) AS size, sum(tf) AS total FROM bags WHERE NOT is_item
), scores AS (
    SELECT item.number AS query, item.id AS item_id, doc.id AS doc_id,
           sum(item.tf * floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * doc.tf // (1000 * doc.tf + 12 * (75 + 25 * length * size // total)))
           )::BIGINT AS score
    FROM bags AS item JOIN postings AS doc USING (term), corpus
    WHERE item.is_item
    GROUP BY item.number, item.id, doc.number, doc.id
)
SELECT item_id,
       row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""

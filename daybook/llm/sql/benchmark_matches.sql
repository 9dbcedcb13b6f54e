-- The fifty documents with the highest integer BM25 score for each benchmark item.
WITH texts AS (
    SELECT true AS is_document, row_number() OVER () AS place, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), occurrences AS MATERIALIZED (
    SELECT is_document, place, id, term, count(*) AS tf
    FROM (
        SELECT is_document, place, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT place, id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY place) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT place) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM occurrences
    WHERE is_document
), scores AS (
    SELECT q.place AS query, q.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * all_documents // all_terms)))
    )::BIGINT AS score
    FROM (SELECT place, id, term FROM occurrences WHERE NOT is_document) q JOIN postings p USING (term)
    GROUP BY q.place, q.id, p.place, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50

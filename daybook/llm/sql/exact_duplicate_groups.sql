-- The texts themselves are grouped, without an index.
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranking AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER ranking = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM texts
WINDOW ranking AS (PARTITION BY normalised ORDER BY chars DESC, doc_id NULLS LAST)

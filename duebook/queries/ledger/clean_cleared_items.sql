-- uses: typed_items
WITH sightings AS (
    SELECT *,
        min(extract_date) OVER (PARTITION BY line_id) AS first_extract,
        max(extract_date) OVER (PARTITION BY line_id) AS last_extract
    FROM typed_items
    WHERE is_cleared
)
SELECT f.* EXCLUDE (is_cleared, extract_date) REPLACE (
    l.clearing_date AS clearing_date, l.clearing_doc AS clearing_doc,
    l.clearing_year AS clearing_year, l.posting_key AS posting_key, l.line_text AS line_text,
    l.ref_doc AS ref_doc, l.ref_year AS ref_year, l.ref_line AS ref_line, l.amount AS amount,
    l.doc_amount AS doc_amount, l.terms AS terms, l.dunning_level AS dunning_level,
    l.last_dunned AS last_dunned
)
FROM sightings f
JOIN sightings l ON l.line_id = f.line_id AND l.extract_date = l.last_extract
WHERE f.extract_date = f.first_extract

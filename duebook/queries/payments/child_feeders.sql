-- uses: clean_cleared_items
-- How many payment documents put money into each clearing document.
SELECT clearing_doc AS child_doc, count(DISTINCT doc_id) AS feeders
FROM clean_cleared_items
WHERE doc_type = 'DZ' AND side = 'H' AND posting_key IN ('11', '15') AND clearing_doc IS NOT NULL
GROUP BY ALL

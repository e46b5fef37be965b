-- uses: child_feeders
SELECT DISTINCT doc_id AS child_doc, clearing_doc AS final_doc, clearing_year AS final_year,
    coalesce(f.feeders, 0) AS feeders
FROM clean_cleared_items
LEFT JOIN child_feeders f ON f.child_doc = doc_id
WHERE doc_type = 'DZ' AND posting_key = '15' AND clearing_doc IS NOT NULL

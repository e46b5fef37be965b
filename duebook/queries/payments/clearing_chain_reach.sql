-- uses: current_ledger, clearing_hops
WITH RECURSIVE deposits AS (
    SELECT * FROM current_ledger
    WHERE doc_type = 'DZ' AND posting_key = '11'
        AND clearing_doc IS NOT NULL AND clearing_year IS NOT NULL
), visits (line_id, doc, year, hops) USING KEY (line_id, doc, year) AS (
    SELECT line_id, clearing_doc, clearing_year, 0 FROM deposits
    UNION ALL
    SELECT DISTINCT v.line_id, final_doc, final_year, v.hops + 1
    FROM visits v
    JOIN clearing_hops ON child_doc = v.doc AND final_year IS NOT NULL
    ANTI JOIN recurring.visits seen
        ON seen.line_id = v.line_id AND seen.doc = final_doc AND seen.year = final_year
), nearest AS (
    SELECT v.* FROM visits v
    SEMI JOIN current_ledger i ON i.clearing_doc = v.doc AND i.clearing_year = v.year
        AND i.side = 'S' AND (i.doc_type LIKE 'F%' OR i.doc_type = 'D1')
    QUALIFY row_number() OVER (PARTITION BY v.line_id ORDER BY hops, year, doc) = 1
)
SELECT line_id, customer_id, amount, hops, doc AS reached_doc, year AS reached_year
FROM deposits LEFT JOIN nearest USING (line_id)

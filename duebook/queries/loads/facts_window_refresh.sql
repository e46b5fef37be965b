-- uses: line_facts, previous_line_facts
WITH fresh AS (
    SELECT *, 'FRESH' AS origin FROM line_facts
    WHERE NOT is_cleared OR clearing_date >= DATE '2026-08-01'
), kept AS (
    SELECT *, 'KEPT' AS origin FROM previous_line_facts ANTI JOIN fresh USING (fact_name, line_id)
    WHERE is_cleared AND clearing_date < DATE '2026-08-01'
)
SELECT fact_name, line_id, origin, customer_id, is_cleared, clearing_date, clearing_doc, amount
FROM (FROM fresh UNION ALL FROM kept)

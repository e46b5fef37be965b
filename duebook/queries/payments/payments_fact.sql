-- uses: payment_candidates, clean_doc_headers, credit_history
WITH reversals AS (
    SELECT l.*, reversal_doc, reversal_year
    FROM payment_lines l JOIN clean_doc_headers USING (company, fiscal_year, doc_id)
    WHERE is_cleared AND reversal_indicator = '2'
), mirrors AS (
    SELECT r.line_id AS reversal_id, o.line_id AS original_id
    FROM reversals r
    JOIN payment_lines o USING (company, customer_id, line_no)
    WHERE o.is_cleared AND o.doc_id = r.reversal_doc AND o.fiscal_year = r.reversal_year
        AND o.amount + r.amount = 0
), enlarged AS (
    SELECT line_id FROM payment_candidates
    UNION
    SELECT reversal_id FROM mirrors WHERE original_id IN (SELECT line_id FROM payment_candidates)
), counted AS (
    SELECT line_id FROM enlarged
    WHERE line_id NOT IN (SELECT line_id FROM reversals)
        OR line_id IN (SELECT reversal_id FROM mirrors WHERE original_id IN (FROM enlarged))
)
SELECT p.*, m.version_no AS commercial_version, k.version_no AS credit_version
FROM payment_lines p
LEFT JOIN commercial_history m ON m.customer_id = p.customer_id
    AND posting_date BETWEEN m.valid_from AND coalesce(m.valid_to, 'infinity')
LEFT JOIN credit_history k ON k.customer_id = p.customer_id
    AND posting_date BETWEEN k.valid_from AND coalesce(k.valid_to, 'infinity')
WHERE line_id IN (FROM counted)

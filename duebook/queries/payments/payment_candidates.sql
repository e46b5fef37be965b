-- uses: payment_lines, commercial_history, customer_dimension, clean_cleared_items
SELECT * FROM payment_lines p
WHERE (line_text = 'Asignación Aut. Deposito' OR posting_key = '11' AND line_text IS NULL)
    AND customer_id IN (SELECT customer_id FROM commercial_history WHERE in_scope)
    AND customer_id NOT IN (
        SELECT customer_id FROM customer_dimension WHERE customer_type = 'TRANSITORIA'
    )
    AND NOT EXISTS (
        SELECT 1 FROM clean_cleared_items d
        WHERE d.doc_type = 'DZ' AND d.posting_key = '11' AND d.clearing_doc = p.doc_id
    )
    AND cash_account IS DISTINCT FROM '0000113090'

-- uses: clean_cleared_items
SELECT line_id, customer_id, doc_date, posting_date, clearing_date, clearing_doc, clearing_year,
    amount
FROM clean_cleared_items p
WHERE clearing_date >= DATE '2022-01-01' AND doc_type = 'DZ' AND side <> 'S' AND amount > 0
    AND (line_text = 'Asignación Aut. Deposito' OR line_text LIKE 'BB%')
    AND NOT EXISTS (
        FROM clean_cleared_items o
        WHERE p.clearing_doc = p.doc_id AND o.line_id <> p.line_id AND o.company = p.company
            AND o.customer_id = p.customer_id AND o.fiscal_year = p.fiscal_year
            AND o.doc_id = p.doc_id AND o.doc_type = 'DZ' AND o.side = 'S' AND o.amount = p.amount
    )

-- uses: clean_cleared_items
SELECT line_id, customer_id, doc_date, due_date, clearing_date, clearing_doc, clearing_year, amount
FROM clean_cleared_items
WHERE clearing_date >= DATE '2022-01-01' AND doc_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6')

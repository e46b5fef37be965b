-- uses: current_ledger, credit_history
SELECT line_id, company, fiscal_year, doc_id, line_no, l.customer_id, doc_type, is_cleared,
    doc_date, posting_date, due_date, clearing_date, clearing_doc, clearing_year, amount,
    m.version_no AS commercial_version, k.version_no AS credit_version
FROM current_ledger l
LEFT JOIN commercial_history m ON m.customer_id = l.customer_id
    AND posting_date BETWEEN m.valid_from AND coalesce(m.valid_to, 'infinity')
LEFT JOIN credit_history k ON k.customer_id = l.customer_id
    AND posting_date BETWEEN k.valid_from AND coalesce(k.valid_to, 'infinity')
WHERE side = 'S' AND (doc_type LIKE 'F%' OR doc_type = 'D1')
    AND l.customer_id IN (SELECT customer_id FROM commercial_history WHERE in_scope)

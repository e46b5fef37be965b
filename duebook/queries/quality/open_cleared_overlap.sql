-- uses: latest_open_items, clean_cleared_items, typed_bank_lines
SELECT 'CUSTOMER' AS ledger_name, company, o.customer_id AS account, fiscal_year, doc_id, line_no,
    o.amount, c.clearing_date AS stale_clearing_date, c.clearing_doc AS stale_clearing_doc
FROM latest_open_items o JOIN clean_cleared_items c USING (company, fiscal_year, doc_id, line_no)
UNION ALL
SELECT 'BANK', company, account, fiscal_year, doc_id, line_no, o.amount, c.clearing_date,
    c.clearing_doc
FROM typed_bank_lines o
JOIN typed_bank_lines c USING (company, account, fiscal_year, doc_id, line_no)
WHERE o.src = 'BSIS' AND o.extract_date = (SELECT max(extract_date) FROM bank_lines)
    AND c.src = 'BSAS'
QUALIFY c.extract_date
    = max(c.extract_date) OVER (PARTITION BY company, account, fiscal_year, doc_id, line_no)

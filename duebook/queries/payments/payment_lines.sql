-- uses: current_ledger, clean_bank_lines
-- Every current payment line, signed as a collection, with its cash account.
SELECT line_id, company, fiscal_year, doc_id, line_no, customer_id, is_cleared, posting_key,
    line_text, doc_date, posting_date, clearing_date, clearing_doc, clearing_year,
    if(side = 'H', amount, -amount) AS amount, cash_account
FROM current_ledger
LEFT JOIN (
    SELECT doc_id, fiscal_year, min(account) AS cash_account
    FROM clean_bank_lines
    WHERE doc_type = 'DZ'
    GROUP BY ALL
) USING (doc_id, fiscal_year)
WHERE doc_type = 'DZ'

-- uses: typed_bank_lines
SELECT account, posting_date, count(*) AS movements,
    sum(if(side = 'S', amount, 0))::DECIMAL(19, 2) AS money_in,
    sum(if(side = 'S', 0, amount))::DECIMAL(19, 2) AS money_out
FROM (
    SELECT DISTINCT company, account, fiscal_year, doc_id, line_no, posting_date, side, amount
    FROM typed_bank_lines
    WHERE posting_date IS NOT NULL AND left(account, 7) IN ('0000111', '0000113')
)
GROUP BY ALL

-- uses: payments_fact
SELECT date_trunc('month', day)::DATE AS month_start, date_basis, count(*) AS payments,
    sum(amount)::DECIMAL(19, 2) AS cash
FROM (
    SELECT 'DOCUMENT' AS date_basis, doc_date AS day, amount FROM payments_fact
    UNION ALL SELECT 'CLEARING', clearing_date, amount FROM payments_fact
    UNION ALL SELECT 'POSTING', posting_date, amount FROM payments_fact
)
WHERE day IS NOT NULL
GROUP BY ALL

-- uses: invoice_paid_dates
WITH judged AS (
    SELECT p.line_id, date_trunc('month', p.doc_date)::DATE AS month_start, p.amount,
        count(i.line_id) AS invoices,
        count(*) FILTER (date_trunc('month', paid_date) = date_trunc('month', p.doc_date))
            AS paid_off
    FROM payments_fact p
    LEFT JOIN payment_bridge ON payment_id = p.line_id
    LEFT JOIN invoice_paid_dates i ON i.line_id = invoice_id
    WHERE p.doc_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * cash / nullif(sum(cash) OVER (PARTITION BY month_start), 0) AS share_pct
FROM (
    SELECT month_start,
        CASE
            WHEN invoices = 0 THEN 'D'
            WHEN paid_off = invoices THEN 'A'
            WHEN paid_off > 0 THEN 'B'
            ELSE 'C'
        END AS payment_class,
        count(*) AS payments, sum(amount)::DECIMAL(19, 2) AS cash
    FROM judged
    GROUP BY ALL
)

-- uses: unapplied_payments
SELECT *, 100 * cash / nullif(sum(cash) OVER (PARTITION BY month_start), 0) AS share_pct
FROM (
    SELECT date_trunc('month', p.doc_date)::DATE AS month_start,
        coalesce(reason, 'APLICADO') AS outcome, count(*) AS payments,
        sum(p.amount)::DECIMAL(19, 2) AS cash
    FROM payments_fact p LEFT JOIN unapplied_payments USING (line_id)
    WHERE p.doc_date IS NOT NULL
    GROUP BY ALL
)

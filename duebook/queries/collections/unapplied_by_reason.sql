-- uses: unapplied_payments
SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY cash DESC, reason))::INT AS rank_no
FROM (
    SELECT date_trunc('month', doc_date)::DATE AS month_start, reason, count(*) AS payments,
        sum(amount)::DECIMAL(19, 2) AS cash
    FROM unapplied_payments
    WHERE doc_date IS NOT NULL
    GROUP BY ALL
)

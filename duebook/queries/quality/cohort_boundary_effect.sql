-- uses: payment_allocation
SELECT *, 100 * amount / nullif(sum(amount) OVER (PARTITION BY cohort), 0) AS share_pct
FROM (
    SELECT cohort,
        coalesce(if(cohort = 'PAGO_A_MES', days_to_pay > 16, days_to_pay >= -3), false)
            AS is_boundary,
        count(*) AS row_count, sum(invoice_amount)::DECIMAL(19, 2) AS amount
    FROM payment_allocation
    WHERE paid_date >= DATE '2026-01-01' AND cohort IN ('PAGO_ANTICIPADO', 'PAGO_A_MES')
    GROUP BY ALL
)

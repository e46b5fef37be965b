-- uses: invoice_paid_dates
SELECT date_trunc('month', paid_date)::DATE AS month_start,
    CASE
        WHEN days_to_pay < 0 THEN 'EARLY'
        WHEN days_to_pay = 0 THEN 'ON_DUE_DATE'
        WHEN days_to_pay <= 15 THEN 'LATE_1_15'
        WHEN days_to_pay <= 30 THEN 'LATE_16_30'
        WHEN days_to_pay <= 60 THEN 'LATE_31_60'
        ELSE 'LATE_OVER_60'
    END AS band,
    count(*) AS invoices, sum(amount)::DECIMAL(19, 2) AS amount
FROM invoice_paid_dates
WHERE days_to_pay IS NOT NULL
GROUP BY ALL

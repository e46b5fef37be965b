-- uses: invoice_paid_dates
SELECT *, repeated = 0 AND unclassified = 0 AND amount = sliced_amount AS is_sound
FROM (
    SELECT date_trunc('month', paid_date)::DATE AS month_start, count(*) AS invoices,
        count(*) - count(DISTINCT line_id) AS repeated,
        count(*) FILTER (slice_no IS NULL OR slice_no NOT IN (1, 2, 3, 4)) AS unclassified,
        sum(i.amount)::DECIMAL(19, 2) AS amount,
        sum(if(slice_no IN (1, 2, 3, 4), i.amount, 0))::DECIMAL(19, 2) AS sliced_amount
    FROM invoice_paid_dates i
    WHERE paid_date IS NOT NULL
    GROUP BY ALL
)

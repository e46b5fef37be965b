-- uses: invoice_paid_dates
SELECT month_start, slice_no, invoices, customers, amount,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY month_start), 0) AS share_pct,
    oldest_doc_date, oldest_due_date
FROM (
    SELECT date_trunc('month', paid_date)::DATE AS month_start, slice_no, count(*) AS invoices,
        count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(19, 2) AS amount,
        min(doc_date) AS oldest_doc_date, min(due_date) AS oldest_due_date
    FROM invoice_paid_dates
    WHERE paid_date IS NOT NULL
    GROUP BY ALL
)

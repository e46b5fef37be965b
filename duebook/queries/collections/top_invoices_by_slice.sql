-- uses: invoice_paid_dates
SELECT date_trunc('month', paid_date)::DATE AS month_start, slice_no,
    (row_number() OVER (PARTITION BY month_start, slice_no ORDER BY amount DESC, line_id))::INT
        AS rank_no,
    line_id, customer_id, customer_name, doc_date, due_date, paid_date, days_to_pay, amount
FROM invoice_paid_dates LEFT JOIN customer_dimension USING (customer_id)
WHERE paid_date IS NOT NULL
QUALIFY rank_no <= 100

-- uses: unapplied_payments
SELECT line_id, date_trunc('month', u.doc_date)::DATE AS month_start, reason,
    row_number() OVER (PARTITION BY month_start, reason ORDER BY u.amount DESC, line_id) AS rank_no,
    customer_id, customer_name, u.doc_date, u.amount, line_text
FROM unapplied_payments u
JOIN payments_fact USING (line_id, customer_id)
LEFT JOIN customer_dimension USING (customer_id)
WHERE u.doc_date IS NOT NULL

-- uses: invoice_paid_dates, budget_calendar
-- The invoices open at each cut-off, with the commercial version of that day, in scope or not.
SELECT month_start, line_id, customer_id, cutoff, (cutoff - due_date)::INT AS days_overdue,
    CASE
        WHEN days_overdue < 0 THEN if(due_date <= month_end, 'A1', 'A2')
        WHEN days_overdue <= 30 THEN 'B'
        WHEN days_overdue <= 60 THEN 'C'
        WHEN days_overdue <= 90 THEN 'D'
        WHEN days_overdue <= 180 THEN 'E'
        WHEN days_overdue <= 365 THEN 'F'
        ELSE 'G'
    END AS bucket,
    channel, status, region_key, in_scope, amount,
    if(paid_date BETWEEN cutoff AND month_end, amount, 0)::DECIMAL(15, 2) AS collected
FROM invoice_paid_dates
JOIN budget_calendar ON doc_date < month_start AND coalesce(clearing_date, 'infinity') >= cutoff
JOIN commercial_history USING (customer_id)
WHERE cal_date = month_start AND month_start BETWEEN DATE '2024-01-01' AND DATE '2026-08-01'
    AND due_date IS NOT NULL AND cutoff BETWEEN valid_from AND coalesce(valid_to, 'infinity')

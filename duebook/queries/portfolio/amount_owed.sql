-- uses: invoices_fact, report_open_credits
SELECT customer_id, count(days) AS open_invoices,
    sum(if(days <= 0, amount, 0))::DECIMAL(19, 2) AS not_due,
    sum(if(days BETWEEN 1 AND 30, amount, 0))::DECIMAL(19, 2) AS overdue_1_30,
    sum(if(days BETWEEN 31 AND 90, amount, 0))::DECIMAL(19, 2) AS overdue_31_90,
    sum(if(days > 90, amount, 0))::DECIMAL(19, 2) AS overdue_91_plus,
    sum(if(days IS NULL, amount, 0))::DECIMAL(19, 2) AS open_credits,
    sum(amount)::DECIMAL(19, 2) AS net_owed
FROM (
    SELECT customer_id, amount, coalesce(DATE '2026-09-04' - due_date, 0) AS days
    FROM invoices_fact
    WHERE NOT is_cleared
    UNION ALL
    SELECT customer_id, amount, NULL FROM report_open_credits
)
GROUP BY ALL

-- uses: own_debts
SELECT customer_id, count(*) FILTER (is_paid) AS paid_invoices,
    sum(paid)::DECIMAL(19, 2) AS paid_amount,
    sum(days_to_pay * paid::DOUBLE) / nullif(sum(paid), 0) AS weighted_days,
    sum(if(days_to_pay <= 0, paid, 0)) / nullif(sum(paid), 0) AS on_time_share,
    sum(if(is_cleared AND NOT is_paid, amount, 0))::DECIMAL(19, 2) AS unmeasured_amount,
    sum(if(is_cleared, 0, amount))::DECIMAL(19, 2) AS open_amount,
    sum(if(days_open > 0, amount, 0))::DECIMAL(19, 2) AS overdue_amount,
    (max(days_open) FILTER (days_open > 0))::INT AS worst_days
FROM (
    SELECT *, is_cleared AND days_to_pay IS NOT NULL AS is_paid, if(is_paid, amount, 0) AS paid,
        if(is_cleared, NULL, DATE '2026-09-04' - due_date) AS days_open
    FROM own_debts
)
GROUP BY ALL

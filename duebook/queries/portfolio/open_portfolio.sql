-- uses: latest_open_items, customer_dimension, credit_history
SELECT line_id, customer_id, customer_name, customer_type, channel, status, route_name,
    salesperson_name, analyst_name, collector_name, credit_limit, doc_type, doc_date, due_date,
    dunning_level, if(side = 'H', -amount, amount) AS signed_amount,
    if(due_date < DATE '2026-09-04', DATE '2026-09-04' - due_date, NULL)::INT AS days_overdue,
    CASE
        WHEN days_overdue IS NULL THEN 'NO_VENCIDO'
        WHEN days_overdue <= 16 THEN 'GRACIA_1_16'
        WHEN days_overdue <= 31 THEN 'VENCIDO_17_31'
        WHEN days_overdue <= 180 THEN 'VENCIDO_32_180'
        ELSE 'VENCIDO_181_MAS'
    END AS band
FROM latest_open_items
JOIN customer_dimension USING (customer_id)
JOIN (
    FROM commercial_history
    WHERE DATE '2026-09-04' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
) USING (customer_id)
LEFT JOIN (
    FROM credit_history
    WHERE DATE '2026-09-04' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
) USING (customer_id)
WHERE doc_type <> 'SA' AND customer_type <> 'SIN_RFC' AND in_scope

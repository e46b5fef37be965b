-- uses: unapplied_payments
SELECT if(p.is_cleared, strftime(p.clearing_date, '%Y'), 'OPEN') AS clearing_period,
    count(*) AS payments,
    sum(p.amount)::DECIMAL(19, 2) AS cash,
    count(n) AS linked_payments,
    sum(if(n > 0, p.amount, 0))::DECIMAL(19, 2) AS linked_cash,
    coalesce(sum(u.amount), 0)::DECIMAL(19, 2) AS unapplied_cash,
    coalesce(sum(n), 0)::BIGINT AS links
FROM payments_fact p
LEFT JOIN unapplied_payments u USING (line_id)
LEFT JOIN (SELECT payment_id AS line_id, count(*) AS n FROM payment_bridge GROUP BY ALL)
    USING (line_id)
GROUP BY ALL

-- uses: unapplied_payments
SELECT payers.*, unapplied_cash / nullif(cash, 0) AS unapplied_share, customer_name, customer_type
FROM (
    SELECT p.customer_id, count(*) AS payments, sum(p.amount)::DECIMAL(19, 2) AS cash,
        count(u.reason) AS unapplied_payments,
        coalesce(sum(u.amount), 0)::DECIMAL(19, 2) AS unapplied_cash
    FROM payments_fact p LEFT JOIN unapplied_payments u USING (line_id)
    GROUP BY ALL
) AS payers
LEFT JOIN customer_dimension USING (customer_id)

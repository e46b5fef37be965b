-- uses: balance_snapshot
SELECT snapshot_date, coalesce(k.analyst_key, '(SIN ASIGNAR)') AS analyst_key,
    count(*) AS customers, sum(b.balance)::DECIMAL(19, 2) AS balance,
    sum(coalesce(k.credit_limit, 0))::DECIMAL(19, 2) AS credit_limit,
    sum(b.balance) / nullif(sum(k.credit_limit), 0) AS utilisation,
    count(*) FILTER (b.balance > coalesce(k.credit_limit, 0)) AS over_limit
FROM balance_snapshot b
LEFT JOIN credit_history k ON k.customer_id = b.customer_id AND version_no = credit_version
GROUP BY ALL

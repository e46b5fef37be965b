-- uses: own_debts
SELECT date_trunc('month', paid_date)::DATE AS month_start,
    coalesce(m.channel, 'SIN CANAL') AS channel, count(*) AS invoices,
    sum(i.amount)::DECIMAL(19, 2) AS amount, avg(i.days_to_pay) AS mean_days,
    sum(i.days_to_pay * i.amount::DOUBLE) / nullif(sum(i.amount), 0) AS weighted_days,
    sum(if(i.days_to_pay <= 0, i.amount, 0)) / nullif(sum(i.amount), 0) AS on_time_share
FROM own_debts i
LEFT JOIN commercial_history m ON m.customer_id = i.customer_id AND version_no = commercial_version
WHERE i.days_to_pay IS NOT NULL
GROUP BY ALL

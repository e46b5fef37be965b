-- uses: own_debts
SELECT date_trunc('month', clearing_date)::DATE AS month_start, count(*) AS invoices,
    sum(amount)::DECIMAL(19, 2) AS cleared_amount,
    sum(measured)::DECIMAL(19, 2) AS measured_amount,
    sum((clearing_date - paid_date) * measured::DOUBLE) / nullif(sum(measured), 0) AS clearing_lag,
    sum(measured) / nullif(sum(amount), 0) AS coverage
FROM (SELECT *, if(days_to_pay IS NULL, 0, amount) AS measured FROM own_debts)
WHERE is_cleared
GROUP BY ALL

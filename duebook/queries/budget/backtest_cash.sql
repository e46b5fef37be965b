-- uses: budget_calendar, payments_fact
-- All cash of each month, and the part of it that came in before the cut-off.
SELECT month_start, (sum(amount) FILTER (cal_date < cutoff))::DECIMAL(19, 2) AS t2,
    sum(amount)::DECIMAL(19, 2) AS actual
FROM budget_calendar LEFT JOIN payments_fact ON doc_date = cal_date
WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2026-08-01'
GROUP BY ALL

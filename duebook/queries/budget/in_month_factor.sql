-- uses: recovery_rates, daily_collections
WITH expected AS (
    SELECT month_start, sum(amount * rate) AS t1
    FROM portfolio_at_cutoffs JOIN recovery_rates USING (bucket, handling)
    GROUP BY ALL
), received AS (
    SELECT month_start, (sum(cash) FILTER (cal_date < cutoff))::DECIMAL(19, 2) AS t2,
        sum(cash)::DECIMAL(19, 2) AS cash
    FROM budget_calendar LEFT JOIN daily_collections ON doc_date = cal_date
    WHERE month_start BETWEEN DATE '2024-08-01' AND DATE '2026-07-01'
    GROUP BY ALL
)
SELECT month_start, t1, t2, cash, sum(cash - t1 - t2) OVER () / nullif(sum(t1) OVER (), 0) AS k
FROM received LEFT JOIN expected USING (month_start)

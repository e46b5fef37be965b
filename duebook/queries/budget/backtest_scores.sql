-- uses: backtest_months
WITH manual AS (
    SELECT month_start, sum(amount) AS budget
    FROM invoices_at_cutoffs
    WHERE channel IN ('10', '40', '60') AND bucket <> 'A2'
    GROUP BY ALL
)
SELECT model_name, count(error_pct) AS months_scored, avg(abs(error_pct)) AS mean_abs_error_pct,
    avg(error_pct) AS bias_pct
FROM (
    SELECT model_name, error_pct FROM backtest_months
    UNION ALL
    SELECT 'MANUAL', 100 * (actual - budget) / nullif(budget, 0)
    FROM backtest_cash LEFT JOIN manual USING (month_start)
    WHERE month_start >= DATE '2026-01-01'
)
GROUP BY ALL

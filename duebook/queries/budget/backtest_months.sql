-- uses: invoices_at_cutoffs, backtest_cash
-- The test months under both calibrations.
WITH months AS (
    SELECT model_name, backtest_cash.*, month_start < DATE '2026-01-01' AS is_training
    FROM (VALUES ('TRAIN_24', DATE '2024-01-01'), ('TRAIN_12', DATE '2025-01-01'))
        AS models (model_name, first_month)
    JOIN backtest_cash ON month_start >= first_month
), debt AS (
    SELECT * FROM invoices_at_cutoffs JOIN months USING (month_start)
    WHERE channel IN ('10', '40', '60')
), rates AS (
    SELECT model_name, bucket, sum(collected) / nullif(sum(amount), 0) AS rate
    FROM debt
    WHERE is_training
    GROUP BY ALL
), terms AS (
    SELECT *,
        t1 * sum(actual - t1 - t2) FILTER (is_training) OVER model
            / nullif(sum(t1) FILTER (is_training) OVER model, 0) AS t3
    FROM months
    LEFT JOIN (
        SELECT model_name, month_start, sum(amount * rate) AS t1
        FROM debt JOIN rates USING (model_name, bucket)
        GROUP BY ALL
    ) USING (model_name, month_start)
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, month_start, t1, t2, t3, t1 + t2 + t3 AS budget, actual,
    100 * (actual - budget) / nullif(budget, 0) AS error_pct
FROM terms
WHERE NOT is_training

-- uses: history_years, settled_payments, settled_invoices
WITH history AS (
    SELECT 'settled_payments' AS table_name, clearing_date, amount FROM settled_payments
    UNION ALL
    SELECT 'settled_invoices', clearing_date, amount FROM settled_invoices
), wanted AS (
    SELECT unnest(['settled_payments', 'settled_invoices']) AS table_name, load_year
    FROM history_years
)
SELECT w.table_name, load_year, count(amount) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(19, 2) AS amount_total
FROM wanted w
LEFT JOIN history h ON h.table_name = w.table_name AND year(clearing_date) = load_year
    AND clearing_date <= DATE '2026-07-31'
GROUP BY ALL

-- uses: balance_snapshot, payments_fact, invoices_fact, employee_dimension
WITH customer_keys (check_name, missing_key) AS (
    SELECT 'BALANCE_CUSTOMER', customer_id FROM balance_snapshot
    UNION ALL SELECT 'PAYMENT_CUSTOMER', customer_id FROM payments_fact
    UNION ALL SELECT 'INVOICE_CUSTOMER', customer_id FROM invoices_fact
), employee_keys (check_name, missing_key) AS (
    SELECT 'SALESPERSON', salesperson_id FROM commercial_history
    UNION ALL SELECT 'ANALYST', analyst_id FROM credit_history
)
SELECT check_name, missing_key, count(*) AS row_count
FROM (
    FROM customer_keys ANTI JOIN customer_dimension ON customer_id = missing_key
    UNION ALL
    FROM employee_keys ANTI JOIN employee_dimension ON employee_id = missing_key
)
WHERE missing_key IS NOT NULL
GROUP BY ALL

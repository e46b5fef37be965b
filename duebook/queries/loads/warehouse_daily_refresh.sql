-- uses: calendar_dimension, employee_dimension, analyst_dimension, settled_payments
-- uses: settled_invoices, balance_snapshot, invoice_paid_dates, unapplied_payments
-- uses: ambiguous_customers
SELECT table_name, row_count, amount_total::DECIMAL(19, 2) AS amount_total, open_rows
FROM (
    SELECT 'payments_fact', count(*), coalesce(sum(amount), 0), count(*) FILTER (NOT is_cleared)
    FROM payments_fact
    UNION ALL
    SELECT 'invoices_fact', count(*), coalesce(sum(amount), 0), count(*) FILTER (NOT is_cleared)
    FROM invoices_fact
    UNION ALL
    SELECT 'settled_payments', count(*), coalesce(sum(amount), 0), NULL FROM settled_payments
    UNION ALL
    SELECT 'settled_invoices', count(*), coalesce(sum(amount), 0), NULL FROM settled_invoices
    UNION ALL
    SELECT 'balance_snapshot', count(*), coalesce(sum(balance), 0), NULL FROM balance_snapshot
    UNION ALL
    SELECT 'invoice_paid_dates', count(*), coalesce(sum(amount), 0), NULL FROM invoice_paid_dates
    UNION ALL
    SELECT 'unapplied_payments', count(*), coalesce(sum(amount), 0), NULL FROM unapplied_payments
    UNION ALL SELECT 'calendar_dimension', count(*), NULL, NULL FROM calendar_dimension
    UNION ALL SELECT 'employee_dimension', count(*), NULL, NULL FROM employee_dimension
    UNION ALL SELECT 'customer_dimension', count(*), NULL, NULL FROM customer_dimension
    UNION ALL SELECT 'commercial_history', count(*), NULL, NULL FROM commercial_history
    UNION ALL SELECT 'credit_history', count(*), NULL, NULL FROM credit_history
    UNION ALL SELECT 'analyst_dimension', count(*), NULL, NULL FROM analyst_dimension
    UNION ALL SELECT 'payment_bridge', count(*), NULL, NULL FROM payment_bridge
    UNION ALL SELECT 'ambiguous_customers', count(*), NULL, NULL FROM ambiguous_customers
) AS audit (table_name, row_count, amount_total, open_rows)

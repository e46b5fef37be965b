-- uses: payments_fact, invoices_fact
-- Payments and invoices in one list.
SELECT fact_name, line_id, customer_id, is_cleared, clearing_date, clearing_doc, amount
FROM (
    SELECT *, 'payments_fact' AS fact_name FROM payments_fact
    UNION ALL BY NAME
    SELECT *, 'invoices_fact' AS fact_name FROM invoices_fact
)

-- uses: invoice_paid_dates
-- The invoices of customers that pay their own debts rather than pass on other people's money.
SELECT * FROM invoice_paid_dates
WHERE customer_id NOT IN (
    SELECT customer_id FROM customer_dimension WHERE customer_type IN ('MARKETPLACE', 'TRANSITORIA')
)

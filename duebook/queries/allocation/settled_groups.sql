-- uses: settled_payments, settled_invoices, customer_dimension
WITH paid AS (
    SELECT clearing_doc, clearing_year, count(*) AS payment_count, sum(amount) AS paid
    FROM settled_payments
    WHERE clearing_doc IS NOT NULL AND clearing_year IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT clearing_doc, clearing_year, count(*) AS invoices, sum(amount) AS total
    FROM settled_invoices
    GROUP BY ALL
), identities AS (
    SELECT clearing_doc, clearing_year,
        count(DISTINCT tax_id) + count(DISTINCT customer_id) FILTER (tax_id IS NULL) AS identities
    FROM clean_cleared_items JOIN customer_dimension USING (customer_id)
    GROUP BY ALL
), refunds AS (
    SELECT clearing_doc, clearing_year, sum(amount) AS refunded
    FROM clean_cleared_items
    WHERE doc_type = 'SA' AND line_text LIKE 'REEM%'
    GROUP BY ALL
), exits AS (
    SELECT doc_id, min(clearing_doc) AS next_doc, min(clearing_year) AS next_year
    FROM clean_cleared_items
    WHERE side = 'H' AND clearing_doc <> doc_id
    GROUP BY ALL
    HAVING count(DISTINCT clearing_doc) = 1
)
SELECT p.clearing_doc, p.clearing_year, payment_count, coalesce(own.invoices, 0) AS invoice_count,
    coalesce(identities.identities = 1, false) AS single_identity,
    coalesce(payment_count = 1 AND abs(p.paid - refunded) < 1, false) AS is_refund,
    coalesce(onward.clearing_doc, p.clearing_doc) AS resolved_doc,
    coalesce(onward.clearing_year, p.clearing_year) AS resolved_year,
    coalesce(own.total, onward.total)::DECIMAL(19, 2) AS resolved_total
FROM paid p
LEFT JOIN billed own USING (clearing_doc, clearing_year)
LEFT JOIN identities USING (clearing_doc, clearing_year)
LEFT JOIN refunds USING (clearing_doc, clearing_year)
LEFT JOIN exits ON exits.doc_id = if(own.invoices IS NULL, p.clearing_doc, NULL)
LEFT JOIN billed onward ON onward.clearing_doc = next_doc AND onward.clearing_year = next_year

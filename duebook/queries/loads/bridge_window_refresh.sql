-- uses: payment_bridge, previous_payment_bridge
WITH fresh AS (
    SELECT line_id FROM payments_fact WHERE NOT is_cleared OR clearing_date >= DATE '2026-08-01'
)
SELECT payment_id, invoice_id, 'FRESH' AS origin, link_rule, clearing_doc, clearing_date
FROM payment_bridge
WHERE payment_id IN (FROM fresh)
UNION ALL
SELECT payment_id, invoice_id, 'KEPT', link_rule, clearing_doc, clearing_date
FROM previous_payment_bridge
WHERE clearing_date < DATE '2026-08-01' AND payment_id NOT IN (FROM fresh)

-- uses: payments_fact, invoices_fact, clearing_hops
WITH direct AS (
    SELECT p.line_id AS payment_id, i.line_id AS invoice_id, 'GRUPO' AS link_rule, p.customer_id,
        p.clearing_doc, p.clearing_date
    FROM payments_fact p JOIN invoices_fact i USING (clearing_doc, clearing_year)
), traceable AS (
    SELECT * FROM payments_fact
    WHERE is_cleared AND posting_key IN ('11', '15')
        AND clearing_doc NOT IN (SELECT child_doc FROM child_feeders WHERE feeders > 1)
)
SELECT * FROM direct
UNION
SELECT p.line_id, i.line_id, 'SEGUNDO_SALTO', p.customer_id, i.clearing_doc, p.clearing_date
FROM traceable p
JOIN clearing_hops h ON h.child_doc = p.clearing_doc
JOIN invoices_fact i ON i.clearing_doc = h.final_doc AND i.clearing_year = h.final_year
WHERE p.line_id NOT IN (SELECT payment_id FROM direct)
UNION
SELECT p.line_id, i.line_id, 'REFERENCIA', p.customer_id, p.clearing_doc, p.clearing_date
FROM traceable p
JOIN current_ledger o ON o.doc_id = p.clearing_doc
JOIN invoices_fact i ON i.doc_id = o.ref_doc AND i.fiscal_year = o.ref_year
WHERE NOT o.is_cleared AND o.doc_type = 'DZ' AND o.posting_key = '15' AND o.ref_doc <> 'V'
    AND NOT i.is_cleared

-- uses: settled_groups, commercial_history
WITH deposits AS (
    SELECT p.*, resolved_doc, resolved_year, resolved_total,
        CASE
            WHEN payment_count > 1 AND invoice_count > 1 THEN 'LOTE_CONCILIACION'
            WHEN resolved_total IS NULL THEN 'SIN_FACTURA_IDENTIFICADA'
        END AS reason
    FROM settled_payments p
    JOIN settled_groups USING (clearing_doc, clearing_year)
    JOIN customer_dimension USING (customer_id)
    JOIN commercial_history USING (customer_id)
    WHERE single_identity AND NOT is_refund AND customer_type <> 'SIN_RFC' AND in_scope
        AND doc_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
)
SELECT p.line_id AS payment_id, i.line_id AS invoice_id, p.customer_id, posting_date AS paid_date,
    i.amount AS invoice_amount,
    p.amount::DOUBLE * i.amount / nullif(resolved_total, 0) AS allocated,
    (posting_date - due_date)::INT AS days_to_pay,
    CASE
        WHEN due_date < date_trunc('month', posting_date) THEN 'PAGO_A_VENCIMIENTO'
        WHEN date_trunc('month', due_date) = date_trunc('month', posting_date) THEN 'PAGO_A_MES'
        ELSE 'PAGO_ANTICIPADO'
    END AS cohort,
    reason
FROM deposits p
JOIN settled_invoices i ON i.clearing_doc = resolved_doc AND i.clearing_year = resolved_year
WHERE reason IS NULL AND i.customer_id NOT IN (
    SELECT customer_id FROM customer_dimension WHERE customer_type = 'SIN_RFC'
)
UNION ALL
SELECT line_id, NULL, customer_id, posting_date, NULL, amount::DOUBLE, NULL, NULL, reason
FROM deposits
WHERE reason IS NOT NULL

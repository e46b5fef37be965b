-- uses: payment_bridge
WITH fruitful AS (
    SELECT child_doc FROM clearing_hops
    SEMI JOIN invoices_fact ON clearing_doc = final_doc AND clearing_year = final_year
)
SELECT line_id, customer_id,
    CASE
        WHEN NOT is_cleared
            THEN if(posting_key NOT IN ('11', '15'), 'LINEA_TECNICA', 'PENDIENTE_DE_APLICAR')
        WHEN reversal_indicator IN ('1', '2') THEN 'REVERSADO'
        WHEN posting_key NOT IN ('11', '15') THEN 'LINEA_TECNICA'
        WHEN NOT EXISTS (FROM clearing_hops WHERE child_doc = clearing_doc) THEN 'SIN_APLICACION'
        WHEN NOT EXISTS (FROM fruitful WHERE child_doc = clearing_doc) THEN 'LIQUIDA_NO_FACTURA'
        WHEN EXISTS (FROM clearing_hops WHERE child_doc = clearing_doc AND feeders > 1)
            THEN 'CADENA_AMBIGUA'
        ELSE 'REVISAR'
    END AS reason,
    is_cleared, p.doc_date, clearing_date, clearing_doc, amount
FROM payments_fact p
LEFT JOIN clean_doc_headers USING (company, fiscal_year, doc_id)
WHERE line_id NOT IN (SELECT payment_id FROM payment_bridge)

-- uses: clean_customers, clean_credit
SELECT customer_id, customer_name, tax_id,
    CASE
        WHEN customer_name LIKE 'ZUNIPAGO%' OR customer_name = 'VELTAPEX TRANSITORIA'
            THEN 'TRANSITORIA'
        WHEN customer_name LIKE 'FERIALUX%' OR customer_name LIKE '%OMBUTREX%' THEN 'MARKETPLACE'
        WHEN credit_label = 'FILIAL' THEN 'FILIAL'
        WHEN tax_id IS NULL THEN 'SIN_RFC'
        WHEN tax_id IN ('XAXX010101000', 'XEXX010101000') THEN 'GENERICO'
        ELSE 'PADRE'
    END AS customer_type,
    CASE customer_type
        WHEN 'TRANSITORIA' THEN 'Transitoria'
        WHEN 'MARKETPLACE' THEN 'Marketplace'
        WHEN 'GENERICO' THEN 'Contado'
        ELSE 'Mayoreo'
    END AS report_type,
    country, city, street, created, is_blocked, extract_date AS last_seen
FROM clean_customers
LEFT JOIN clean_credit USING (extract_date, customer_id)
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id)

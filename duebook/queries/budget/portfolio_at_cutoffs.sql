-- uses: invoices_at_cutoffs, analyst_dimension
SELECT i.* EXCLUDE (in_scope, amount, collected), a.analyst_key, handling, amount, collected
FROM invoices_at_cutoffs i
LEFT JOIN credit_history k ON k.customer_id = i.customer_id
    AND cutoff BETWEEN valid_from AND coalesce(valid_to, 'infinity')
JOIN analyst_dimension a ON a.analyst_key = coalesce(k.analyst_key, '(SIN ASIGNAR)')
WHERE in_scope

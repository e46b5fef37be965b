-- uses: aged_balances, credit_history
SELECT b.*, m.version_no AS commercial_version, k.version_no AS credit_version
FROM aged_balances b
LEFT JOIN commercial_history m ON m.customer_id = b.customer_id
    AND snapshot_date BETWEEN m.valid_from AND coalesce(m.valid_to, 'infinity')
LEFT JOIN credit_history k ON k.customer_id = b.customer_id
    AND snapshot_date BETWEEN k.valid_from AND coalesce(k.valid_to, 'infinity')

-- uses: payments_fact
SELECT doc_date, sum(amount)::DECIMAL(19, 2) AS cash, count(*) AS payments,
    count(DISTINCT customer_id) AS customers
FROM payments_fact JOIN commercial_history USING (customer_id)
WHERE in_scope AND doc_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL

-- uses: payments_fact
SELECT date_trunc('month', doc_date)::DATE AS month_start, dimension_name,
    coalesce(member, 'SIN DATO') AS member_key, count(*) AS payments,
    sum(amount)::DECIMAL(19, 2) AS cash
FROM (
    SELECT doc_date, amount,
        unnest(['CHANNEL', 'SALESPERSON', 'COLLECTOR', 'CUSTOMER_TYPE']) AS dimension_name,
        unnest([channel, salesperson_id, collector_id, report_type]) AS member
    FROM payments_fact p
    LEFT JOIN customer_dimension c ON c.customer_id = p.customer_id
    LEFT JOIN commercial_history m
        ON m.customer_id = p.customer_id AND m.version_no = commercial_version
    LEFT JOIN credit_history k ON k.customer_id = p.customer_id AND k.version_no = credit_version
)
WHERE doc_date IS NOT NULL
GROUP BY ALL

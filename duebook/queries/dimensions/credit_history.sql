-- uses: clean_credit, commercial_history, primary_partners
WITH snapshots AS (
    SELECT c.*, analyst_id, analyst_name, collector_id, collector_name,
        [credit_limit::VARCHAR, credit_block, risk_class, credit_label, credit_group, analyst_id,
            analyst_name, collector_id, collector_name] AS state
    FROM clean_credit c
    LEFT JOIN commercial_history v ON v.customer_id = c.customer_id
        AND c.extract_date BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
    LEFT JOIN primary_partners p ON p.extract_date = c.extract_date
        AND p.customer_id = c.customer_id AND p.channel = v.channel AND p.division = v.division
), changes AS (
    SELECT * FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id,
    (row_number() OVER life)::INT AS version_no,
    if(extract_date = (SELECT min(extract_date) FROM credit_control), DATE '2020-01-01',
        extract_date) AS valid_from,
    lead(extract_date) OVER life - 1 AS valid_to,
    lead(extract_date) OVER life IS NULL AS is_current,
    credit_limit, credit_block, risk_class, credit_label, credit_group, analyst_id, analyst_name,
    collector_id, collector_name, coalesce(upper(analyst_name), '(SIN ASIGNAR)') AS analyst_key
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY extract_date)

-- uses: clean_credit
WITH snapshots AS (
    SELECT *, [credit_limit::VARCHAR, credit_block, risk_class, credit_label, credit_group] AS state
    FROM clean_credit
), changes AS (
    SELECT * FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id, (row_number() OVER life)::INT AS version_no, extract_date AS valid_from,
    lead(extract_date) OVER life - 1 AS valid_to,
    lead(extract_date) OVER life IS NULL AS is_current,
    credit_limit, credit_block, risk_class, credit_label, credit_group
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY extract_date)

-- uses: landed_keys
SELECT table_name, extract_date, count(*) AS row_count,
    count(*) FILTER (copy_no = 2) AS repeated_keys,
    count(*) FILTER (copy_no > 1) AS surplus_rows,
    count(*) FILTER (mandt <> '400') AS other_tenant_rows,
    count(*) FILTER (mandt = '400' AND NOT is_well_formed) AS malformed_rows,
    count(*) FILTER (mandt = '400' AND is_well_formed AND copy_no = 1) AS usable_keys,
    surplus_rows = 0 AND malformed_rows = 0 AS is_clean
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, extract_date, mandt, row_key) AS copy_no
    FROM landed_keys
)
GROUP BY table_name, extract_date

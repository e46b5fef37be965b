-- uses: history_years
WITH history AS (
    SELECT 'cleared_items' AS table_name, augdt AS day
    FROM (SELECT DISTINCT * FROM cleared_items)
    WHERE extract_date = (SELECT min(extract_date) FROM cleared_items)
    UNION ALL
    SELECT 'doc_headers', budat
    FROM (SELECT DISTINCT * FROM doc_headers)
    WHERE extract_date = (SELECT min(extract_date) FROM doc_headers) AND blart = 'DZ'
    UNION ALL
    SELECT 'bank_lines', budat
    FROM (SELECT DISTINCT * FROM bank_lines)
    WHERE extract_date = (SELECT min(extract_date) FROM bank_lines)
        AND src = 'BSAS' AND left(hkont, 7) IN ('0000111', '0000113')
), wanted AS (
    SELECT unnest(['cleared_items', 'doc_headers', 'bank_lines']) AS table_name, load_year
    FROM history_years
)
SELECT w.table_name, load_year,
    if(load_year <= 2023 AND count(day) > 0, 'SKIPPED', 'LOADED') AS outcome,
    if(load_year <= 2023, 0, count(day)) AS rows_inserted,
    count(day) AS rows_stored
FROM wanted w
LEFT JOIN history h ON h.table_name = w.table_name
    AND day BETWEEN load_year || '0101' AND load_year || '1231'
GROUP BY w.table_name, load_year

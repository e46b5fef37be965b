-- uses: history_years, typed_items, typed_bank_lines
WITH history (table_name, day, net) AS (
    SELECT 'clean_cleared_items', clearing_date, if(side = 'S', amount, -amount)
    FROM typed_items
    WHERE is_cleared AND extract_date = (SELECT min(extract_date) FROM cleared_items)
        AND clearing_date < date_trunc('month', extract_date) - INTERVAL 1 MONTH
    UNION ALL
    SELECT 'clean_doc_headers',
        try_strptime(regexp_extract(budat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE, NULL
    FROM (SELECT DISTINCT * FROM doc_headers)
    WHERE extract_date = (SELECT min(extract_date) FROM doc_headers) AND mandt = '400'
        AND regexp_full_match(gjahr, '\d{4}') AND trim(blart, ' ') = 'DZ'
    UNION ALL
    SELECT 'clean_bank_lines', posting_date, if(side = 'S', amount, -amount)
    FROM typed_bank_lines
    WHERE extract_date = (SELECT min(extract_date) FROM bank_lines)
        AND src IN ('BSAS', 'BSIS') AND left(account, 7) IN ('0000111', '0000113')
    QUALIFY row_number()
        OVER (PARTITION BY company, account, fiscal_year, doc_id, line_no ORDER BY is_cleared) = 1
), wanted AS (
    SELECT unnest(['clean_cleared_items', 'clean_doc_headers', 'clean_bank_lines']) AS table_name,
        load_year
    FROM history_years
)
SELECT w.table_name, load_year, count(day) AS row_count,
    if(w.table_name = 'clean_doc_headers', NULL, coalesce(sum(net), 0))::DECIMAL(19, 2)
        AS net_amount
FROM wanted w LEFT JOIN history h ON h.table_name = w.table_name AND year(day) = load_year
GROUP BY w.table_name, load_year

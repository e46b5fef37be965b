-- uses: clean_cleared_items, clean_bank_lines
WITH raw_lines AS (
    SELECT 'cleared_items' AS table_name, budat, shkzg, dmbtr
    FROM cleared_items
    WHERE mandt = '400'
    QUALIFY row_number()
        OVER (PARTITION BY belnr, bukrs, gjahr, buzei ORDER BY extract_date DESC) = 1
    UNION ALL
    SELECT 'bank_lines', budat, shkzg, dmbtr
    FROM bank_lines
    WHERE mandt = '400' AND src = 'BSAS' AND left(hkont, 7) IN ('0000111', '0000113')
    QUALIFY row_number()
        OVER (PARTITION BY belnr, bukrs, hkont, gjahr, buzei ORDER BY extract_date DESC) = 1
), raw_years AS (
    SELECT table_name,
        if(regexp_matches(budat, '^\d{4}') AND budat NOT LIKE '0000%', left(budat, 4), 'NONE')
            AS posting_year,
        count(*) AS n, sum(if(shkzg = 'S', dmbtr, -dmbtr)) AS net
    FROM raw_lines
    GROUP BY ALL
), clean_years AS (
    SELECT table_name, coalesce(strftime(posting_date, '%Y'), 'NONE') AS posting_year,
        count(*) AS n, sum(if(side = 'S', amount, -amount)) AS net
    FROM (
        SELECT 'cleared_items' AS table_name, posting_date, side, amount FROM clean_cleared_items
        UNION ALL
        SELECT 'bank_lines', posting_date, side, amount FROM clean_bank_lines WHERE is_cleared
    )
    GROUP BY ALL
)
SELECT table_name, posting_year, coalesce(r.n, 0) AS raw_rows, coalesce(c.n, 0) AS clean_rows,
    coalesce(r.net, 0)::DECIMAL(19, 2) AS raw_net, coalesce(c.net, 0)::DECIMAL(19, 2) AS clean_net,
    if(raw_rows = clean_rows AND raw_net = clean_net, 'OK', 'DIFIERE') AS verdict
FROM raw_years r FULL JOIN clean_years c USING (table_name, posting_year)

-- The key of every landed row, and whether its customer, year and line number are well formed.
SELECT table_name, extract_date, mandt, row_key,
    coalesce(regexp_full_match(kunnr, '\d{10}'), true)
        AND coalesce(regexp_full_match(gjahr, '\d{4}'), true)
        AND coalesce(regexp_full_match(buzei, '\d{3}'), true) AS is_well_formed
FROM (
    SELECT *, 'cleared_items' AS table_name, [belnr, bukrs, gjahr, buzei] AS row_key
    FROM cleared_items
    UNION ALL BY NAME
    SELECT *, 'open_items' AS table_name, [belnr, bukrs, gjahr, buzei] AS row_key FROM open_items
    UNION ALL BY NAME
    SELECT *, 'doc_headers' AS table_name, [belnr, bukrs, gjahr] AS row_key FROM doc_headers
    UNION ALL BY NAME
    SELECT *, 'bank_lines' AS table_name, [belnr, src, bukrs, hkont, gjahr, buzei] AS row_key
    FROM bank_lines
    UNION ALL BY NAME
    SELECT *, 'customer_master' AS table_name, [kunnr] AS row_key FROM customer_master
    UNION ALL BY NAME
    SELECT *, 'sales_areas' AS table_name, [kunnr, vkorg, vtweg, spart] AS row_key FROM sales_areas
    UNION ALL BY NAME
    SELECT *, 'partner_roles' AS table_name, [kunnr, vkorg, vtweg, spart, parvw, parza] AS row_key
    FROM partner_roles
    UNION ALL BY NAME
    SELECT *, 'credit_control' AS table_name, [kunnr, kkber] AS row_key FROM credit_control
    UNION ALL BY NAME
    SELECT *, 'company_data' AS table_name, [kunnr, bukrs] AS row_key FROM company_data
    UNION ALL BY NAME
    SELECT *, 'employees' AS table_name, [pernr, subty, objps, seqnr, begda, endda] AS row_key
    FROM employees
    UNION ALL BY NAME
    SELECT *, 'route_names' AS table_name, [kvgr1, spras] AS row_key FROM route_names
)

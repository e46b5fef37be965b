-- uses: latest_open_items, clean_cleared_items, clean_doc_headers, clean_bank_lines
-- uses: clean_customers, clean_partner_roles, clean_credit, clean_sales_areas
-- uses: clean_company_data, clean_dunning
SELECT table_name, row_count, amount_total::DECIMAL(19, 2) AS amount_total
FROM (
    SELECT 'clean_open_items', count(*), coalesce(sum(amount), 0) FROM latest_open_items
    UNION ALL
    SELECT 'clean_cleared_items', count(*), coalesce(sum(amount), 0) FROM clean_cleared_items
    UNION ALL
    SELECT 'clean_cleared_bank_lines', count(*), coalesce(sum(amount), 0)
    FROM clean_bank_lines WHERE is_cleared
    UNION ALL
    SELECT 'clean_open_bank_lines', count(*), coalesce(sum(amount), 0)
    FROM clean_bank_lines WHERE NOT is_cleared
    UNION ALL
    SELECT 'clean_doc_headers', count(*), NULL FROM clean_doc_headers
    UNION ALL
    SELECT 'clean_customers', count(*), NULL
    FROM clean_customers WHERE extract_date = (SELECT max(extract_date) FROM customer_master)
    UNION ALL
    SELECT 'clean_partner_roles', count(*), NULL
    FROM clean_partner_roles WHERE extract_date = (SELECT max(extract_date) FROM partner_roles)
    UNION ALL
    SELECT 'clean_credit', count(*), NULL
    FROM clean_credit WHERE extract_date = (SELECT max(extract_date) FROM credit_control)
    UNION ALL
    SELECT 'clean_sales_areas', count(*), NULL
    FROM clean_sales_areas WHERE extract_date = (SELECT max(extract_date) FROM sales_areas)
    UNION ALL
    SELECT 'clean_company_data', count(*), NULL
    FROM clean_company_data WHERE extract_date = (SELECT max(extract_date) FROM company_data)
    UNION ALL
    SELECT 'clean_dunning', count(*), NULL
    FROM clean_dunning WHERE extract_date = (SELECT max(extract_date) FROM company_data)
    UNION ALL
    SELECT 'clean_employees', count(*), NULL
    FROM current_employees WHERE extract_date = (SELECT max(extract_date) FROM employees)
) AS audit (table_name, row_count, amount_total)

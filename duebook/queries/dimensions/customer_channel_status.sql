-- uses: clean_sales_areas, primary_partners, clean_customers
SELECT extract_date, customer_id, channel, division, region, route, route_name, terms,
    a.order_block, salesperson_id, salesperson_name, analyst_id, analyst_name, manager_id,
    manager_name, tax_id,
    CASE
        WHEN channel NOT IN ('10', '20', '40', '60') OR left(customer_id, 1) IN ('5', '6', '7', '9')
            THEN 'FUERA_DE_ALCANCE'
        WHEN route_name IN ('JUR-A01', 'JUR-B02') OR region = 'MXZLEG'
            OR salesperson_name IN ('MESA JURIDICO', 'BUFETE EXTRAJUDICIAL')
            OR analyst_name IN ('MESA JURIDICO', 'BUFETE EXTRAJUDICIAL') THEN 'LEGAL'
        WHEN route_name LIKE '6%' OR salesperson_name LIKE '%INACTIVOS%' THEN 'INACTIVO'
        WHEN tax_id NOT IN ('XAXX010101000', 'XEXX010101000') AND a.order_block IS NULL
            AND salesperson_id IS NOT NULL THEN 'ACTIVO'
        ELSE 'REVISAR'
    END AS status
FROM clean_sales_areas a
LEFT JOIN primary_partners USING (extract_date, customer_id, channel, division)
LEFT JOIN clean_customers USING (extract_date, customer_id)

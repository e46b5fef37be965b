-- uses: customer_channel_status
WITH picks AS (
    SELECT *, [region, route, route_name, terms, salesperson_id, salesperson_name, manager_id,
        manager_name, status] AS state
    FROM customer_channel_status
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, customer_id
        ORDER BY list_position(
            ['ACTIVO', 'LEGAL', 'REVISAR', 'INACTIVO', 'FUERA_DE_ALCANCE'], status
        ), channel, division
    ) = 1
), changes AS (
    SELECT * FROM picks
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id,
    (row_number() OVER life)::INT AS version_no,
    if(extract_date = (SELECT min(extract_date) FROM sales_areas), DATE '2020-01-01', extract_date)
        AS valid_from,
    lead(extract_date) OVER life - 1 AS valid_to,
    lead(extract_date) OVER life IS NULL AS is_current,
    channel, division, region, route, route_name, terms, salesperson_id, salesperson_name,
    manager_id, manager_name, status,
    channel IN ('10', '40', '60') AND status <> 'FUERA_DE_ALCANCE' AS in_scope,
    coalesce(upper(region), 'SIN REGION') AS region_key
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY extract_date)

-- uses: clean_partner_roles
-- Per extract and sales area, the holder with the lowest counter of each of the four roles.
SELECT extract_date, customer_id, channel, division,
    max(partner_id) FILTER (role_code = 'VE') AS salesperson_id,
    max(partner_name) FILTER (role_code = 'VE') AS salesperson_name,
    max(partner_id) FILTER (role_code = 'E1') AS analyst_id,
    max(partner_name) FILTER (role_code = 'E1') AS analyst_name,
    max(partner_id) FILTER (role_code = 'GR') AS manager_id,
    max(partner_name) FILTER (role_code = 'GR') AS manager_name,
    max(partner_id) FILTER (role_code = 'CC') AS collector_id,
    max(partner_name) FILTER (role_code = 'CC') AS collector_name
FROM (
    SELECT * FROM clean_partner_roles
    QUALIFY counter = min(counter)
        OVER (PARTITION BY extract_date, customer_id, channel, division, role_code)
)
GROUP BY ALL

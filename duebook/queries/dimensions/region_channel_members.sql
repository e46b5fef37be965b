-- uses: commercial_history
SELECT 'CHANNEL' AS dimension_name, channel AS member_key, channel AS member_name,
    channel IN ('10', '40', '60') AS in_scope, NULL::BOOLEAN AS is_commercial
FROM (SELECT channel FROM commercial_history UNION SELECT 'SIN CANAL')
UNION ALL
SELECT 'REGION', region_key, region_key, NULL, true
FROM (SELECT region_key FROM commercial_history UNION SELECT 'SIN REGION')
WHERE region_key <> 'MXZLEG'
UNION ALL
SELECT 'REGION', 'MXZLEG', 'Cobranza legal', NULL, false

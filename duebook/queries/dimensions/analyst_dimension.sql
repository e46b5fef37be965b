-- uses: credit_history
SELECT analyst_key, analyst_id,
    CASE
        WHEN analyst_key = '(SIN ASIGNAR)' OR analyst_key LIKE 'VACANTE%' THEN 'SIN_ASIGNAR'
        WHEN analyst_key LIKE '%EXTRAJUDICIAL%' THEN 'EXTRAJUDICIAL'
        WHEN analyst_key LIKE '%JURIDICO%' THEN 'JURIDICO'
        WHEN analyst_key LIKE 'INACTIVOS%' THEN 'INACTIVO'
        ELSE 'GESTIONABLE'
    END AS handling,
    handling IN ('JURIDICO', 'GESTIONABLE') AS is_collectable,
    handling = 'GESTIONABLE'
        AND NOT regexp_matches(analyst_key, '^(CAJERA|BTOB|VERIFICACION)|CALL CENTER') AS is_person,
    false AS is_reviewed
FROM (
    SELECT analyst_key, max(analyst_id) AS analyst_id
    FROM (SELECT analyst_key, analyst_id FROM credit_history UNION SELECT '(SIN ASIGNAR)', NULL)
    GROUP BY ALL
)

-- uses: credit_history
WITH records AS (
    SELECT row_number() OVER () AS record_no, *
    FROM (
        SELECT 'commercial_history' AS table_name, customer_id AS member, valid_from,
            coalesce(valid_to, 'infinity') AS valid_to, is_current
        FROM commercial_history
        UNION ALL
        SELECT 'credit_history', customer_id, valid_from, coalesce(valid_to, 'infinity'), is_current
        FROM credit_history
        UNION ALL
        SELECT 'employees', pernr,
            try_strptime(regexp_extract(begda, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
            try_strptime(regexp_extract(endda, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
            endda = '99991231'
        FROM (SELECT DISTINCT * FROM employees)
        WHERE mandt = '400' AND extract_date = (SELECT max(extract_date) FROM employees)
    )
), per_member AS (
    SELECT table_name, member, count(DISTINCT a.record_no) AS n,
        count(DISTINCT a.record_no) FILTER (a.is_current) AS current_n,
        bool_or(
            a.record_no <> b.record_no AND a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to
            AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
        ) AS has_overlap
    FROM records a JOIN records b USING (table_name, member)
    GROUP BY ALL
)
SELECT table_name, count(member) AS members, coalesce(sum(n), 0)::BIGINT AS versions,
    count(*) FILTER (current_n > 1) AS several_current, count(*) FILTER (has_overlap) AS overlapping
FROM (VALUES ('commercial_history'), ('credit_history'), ('employees')) AS checked (table_name)
LEFT JOIN per_member USING (table_name)
GROUP BY ALL

-- uses: history_years
SELECT hkont, load_year, count(*) AS row_count,
    coalesce(sum(if(shkzg = 'S', dmbtr, -dmbtr)), 0)::DECIMAL(19, 2) AS net_amount
FROM (SELECT DISTINCT * FROM bank_lines)
JOIN history_years ON budat BETWEEN load_year || '0101' AND load_year || '1231'
WHERE extract_date = (SELECT min(extract_date) FROM bank_lines)
    AND src = 'BSIS' AND left(hkont, 7) IN ('0000111', '0000113')
GROUP BY ALL

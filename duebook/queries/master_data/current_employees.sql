-- The employees with a current record in each extract.
SELECT extract_date, pernr AS employee_id, max(nullif(trim(ename, ' '), '')) AS employee_name
FROM employees
WHERE mandt = '400' AND endda = '99991231'
GROUP BY ALL

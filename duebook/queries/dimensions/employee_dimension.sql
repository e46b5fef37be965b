-- uses: current_employees
SELECT employee_id, employee_name, extract_date AS last_seen
FROM current_employees
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY employee_id)

-- uses: clean_open_items
-- Every customer's open balance on each extract's day, split by age.
SELECT extract_date AS snapshot_date, customer_id,
    sum(debt)::DECIMAL(18, 2) AS balance,
    sum(if(days >= 1, 0, debt))::DECIMAL(18, 2) AS not_due,
    sum(if(days BETWEEN 1 AND 16, debt, 0))::DECIMAL(18, 2) AS grace,
    sum(if(days >= 17, debt, 0))::DECIMAL(18, 2) AS overdue,
    sum(if(days BETWEEN 17 AND 31, debt, 0))::DECIMAL(18, 2) AS overdue_17_31,
    sum(if(days BETWEEN 32 AND 180, debt, 0))::DECIMAL(18, 2) AS overdue_32_180,
    sum(if(days > 180, debt, 0))::DECIMAL(18, 2) AS overdue_181_plus,
    count(*) AS line_count,
    (max(days) FILTER (days >= 1))::INT AS worst_days,
    count(dunning_level) AS dunned_lines,
    max(dunning_level) AS top_dunning_level
FROM (
    SELECT *, if(side = 'H', -amount, amount) AS debt, extract_date - due_date AS days
    FROM clean_open_items
    WHERE doc_type <> 'SA'
)
GROUP BY ALL

-- uses: monthly_budget_issue
SELECT *, if(abs(budget_to_date) < 0.005, NULL, actual_to_date / budget_to_date) AS attainment
FROM (
    SELECT cal_date, origin, amount AS budget, coalesce(cash, 0)::DECIMAL(19, 2) AS actual,
        sum(coalesce(amount, 0)) OVER to_date AS budget_to_date,
        (sum(coalesce(cash, 0)) OVER to_date)::DECIMAL(19, 2) AS actual_to_date
    FROM monthly_budget_issue LEFT JOIN daily_collections ON doc_date = cal_date
    WINDOW to_date AS (ORDER BY cal_date)
)

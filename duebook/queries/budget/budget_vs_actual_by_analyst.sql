-- uses: segment_budget
SELECT analyst_key, bucket, is_collectable, portfolio, expected, collected,
    collected / nullif(expected, 0) AS attainment
FROM (
    SELECT analyst_key, bucket, sum(portfolio)::DECIMAL(19, 2) AS portfolio,
        sum(expected) AS expected
    FROM segment_budget
    GROUP BY ALL
)
JOIN (
    SELECT analyst_key, bucket, sum(collected)::DECIMAL(19, 2) AS collected
    FROM portfolio_at_cutoffs
    WHERE month_start = DATE '2026-08-01'
    GROUP BY ALL
) USING (analyst_key, bucket)
JOIN analyst_dimension USING (analyst_key)

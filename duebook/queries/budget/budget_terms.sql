-- uses: segment_budget, in_month_factor
WITH terms AS (
    SELECT month_start, cutoff, (SELECT sum(expected) FROM segment_budget) AS t1,
        coalesce(sum(cash) FILTER (cal_date < cutoff), 0)::DECIMAL(19, 2) AS t2,
        (SELECT max(k) FROM in_month_factor) AS k
    FROM budget_calendar LEFT JOIN daily_collections ON doc_date = cal_date
    WHERE month_start = DATE '2026-08-01'
    GROUP BY month_start, cutoff
)
SELECT *, k * t1 AS t3, t1 + t2 + k * t1 AS budget,
    (
        SELECT sum(expected) FROM segment_budget JOIN analyst_dimension USING (analyst_key)
        WHERE is_collectable
    ) AS collectable_t1,
    (SELECT count(*) FROM segment_budget) AS segments,
    (SELECT count(*) FROM segment_budget WHERE rate_origin = 'BUCKET') AS fallback_segments
FROM terms

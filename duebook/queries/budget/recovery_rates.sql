-- uses: portfolio_at_cutoffs
WITH history AS (
    SELECT * FROM portfolio_at_cutoffs
    WHERE month_start BETWEEN DATE '2024-08-01' AND DATE '2026-07-01'
), buckets AS (
    SELECT bucket, sum(collected) / nullif(sum(amount), 0) AS bucket_rate,
        unnest((SELECT list(DISTINCT handling) FROM analyst_dimension)) AS handling
    FROM history
    GROUP BY bucket
), cells AS (
    SELECT bucket, handling, count(*) AS n, sum(collected) / nullif(sum(amount), 0) AS cell_rate
    FROM history
    GROUP BY ALL
)
SELECT bucket, handling, coalesce(n, 0) AS history_rows,
    if(n >= 500, cell_rate, bucket_rate) AS rate, if(n >= 500, 'SEGMENTO', 'BUCKET') AS rate_origin
FROM buckets LEFT JOIN cells USING (bucket, handling)

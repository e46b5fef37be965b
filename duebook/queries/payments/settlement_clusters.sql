-- uses: clean_cleared_items
WITH RECURSIVE lines AS (
    SELECT company, fiscal_year, doc_id, customer_id,
        clearing_year || '|' || clearing_doc AS group_id
    FROM clean_cleared_items
    WHERE clearing_doc IS NOT NULL AND clearing_year IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.group_id, b.group_id AS neighbour
    FROM lines a JOIN lines b USING (company, fiscal_year, doc_id)
), reachable (group_id, other) AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.group_id, n.neighbour FROM reachable r JOIN neighbours n ON n.group_id = r.other
), clusters AS (
    SELECT group_id, min(other) AS cluster_id FROM reachable GROUP BY ALL
)
SELECT group_id, cluster_id, cluster_groups, cluster_lines, cluster_customers
FROM clusters
JOIN (
    SELECT cluster_id, count(DISTINCT group_id) AS cluster_groups, count(*) AS cluster_lines,
        count(DISTINCT customer_id) AS cluster_customers
    FROM lines JOIN clusters USING (group_id)
    GROUP BY ALL
) USING (cluster_id)

-- The percentiles of the distance to the second nearest other well.
WITH ranked AS (
    SELECT dist,
           row_number() OVER (ORDER BY dist) AS place,
           count(*) OVER (ORDER BY dist) AS n_core,
           count(*) OVER () AS n
    FROM ${knn_graph}
    WHERE neighbor_rank = 2
)
SELECT step::INTEGER AS "percent", dist AS radius, n_core
FROM ranked JOIN range(1, 101) steps(step) ON place = (step * n + 99) // 100

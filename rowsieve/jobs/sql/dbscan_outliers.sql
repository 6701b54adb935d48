-- The complete wells with no core within 1000.
WITH close_pairs AS MATERIALIZED ${radius_pairs},
counts AS (SELECT well_id AS neighbor_id, count(*) AS n_near FROM close_pairs GROUP BY well_id)
SELECT *
FROM wells
WHERE well_id IN (
    SELECT well_id FROM close_pairs JOIN counts USING (neighbor_id) GROUP BY well_id HAVING max(n_near) < 3
)

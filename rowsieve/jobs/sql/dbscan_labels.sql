-- Roles and clusters at radius 1000 with at least 3 wells.
WITH RECURSIVE
close_pairs AS MATERIALIZED ${radius_pairs},
counts AS (SELECT well_id, count(*) AS n_near FROM close_pairs GROUP BY well_id),
cores AS (SELECT well_id FROM counts WHERE n_near >= 3),
links AS MATERIALIZED (SELECT * FROM close_pairs WHERE well_id IN (FROM cores) AND neighbor_id IN (FROM cores)),
reached(origin, core) AS (
    SELECT well_id, well_id FROM links GROUP BY well_id HAVING well_id = min(neighbor_id)
    UNION
    SELECT origin, neighbor_id FROM reached JOIN links ON well_id = core
),
clusters AS (
    SELECT well_id, min(origin) AS cluster FROM close_pairs JOIN reached ON core = neighbor_id GROUP BY well_id
)
SELECT well_id,
       CASE WHEN n_near >= 3 THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role,
       coalesce(cluster, -1) AS cluster,
       n_near
FROM counts LEFT JOIN clusters USING (well_id)

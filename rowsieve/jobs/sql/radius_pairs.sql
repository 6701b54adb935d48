-- The pairs of wells within 1000 of each other.
SELECT id AS well_id, other_id AS neighbor_id, sqrt(sq_dist) AS dist
FROM ${well_distances}
WHERE sqrt(sq_dist) <= 1000

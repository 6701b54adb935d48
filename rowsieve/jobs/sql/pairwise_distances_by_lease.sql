-- The distance matrix of each lease.
SELECT id AS well_id, other_id, lease_id, sq_dist, sqrt(sq_dist) AS dist
FROM ${well_distances}
WHERE lease_id = other_lease_id

-- Every ordered pair of complete wells, each well with itself included.
SELECT a.id, b.id AS other_id, a.lease_id, b.lease_id AS other_lease_id,
       pow(a.v[1] - b.v[1], 2) + pow(a.v[2] - b.v[2], 2) + pow(a.v[3] - b.v[3], 2)
       + pow(a.v[4] - b.v[4], 2) + pow(a.v[5] - b.v[5], 2) + pow(a.v[6] - b.v[6], 2) AS sq_dist
FROM ${well_points} a, ${well_points} b

-- Each well's 20 nearest others.
SELECT id AS well_id,
       row_number() OVER (PARTITION BY id ORDER BY sq_dist, other_id)::INTEGER AS neighbor_rank,
       other_id AS neighbor_id,
       sqrt(sq_dist) AS dist
FROM ${well_distances}
WHERE id <> other_id
QUALIFY neighbor_rank <= 20

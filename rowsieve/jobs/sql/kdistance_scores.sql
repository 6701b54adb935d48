-- Each well's 5th, 24th and 200th smallest distance to the others. The first in its list is that to itself.
SELECT id AS well_id, dists[6] AS kdist_5, dists[25] AS kdist_24, dists[201] AS kdist_200
FROM (SELECT id, min(sqrt(sq_dist), 201) AS dists FROM ${well_distances} GROUP BY id)

-- Each complete well's nearest centre.
SELECT id AS well_id, center_id,
       sqrt(pow(v[1] - east_ft, 2) + pow(v[2] - north_ft, 2) + pow(v[3] - ground_ft, 2)
            + pow(v[4] - depth_ft, 2) + pow(v[5] - casing_ft, 2) + pow(v[6] - flow_gpm, 2)) AS dist
FROM ${well_points}, well_centers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, center_id) = 1

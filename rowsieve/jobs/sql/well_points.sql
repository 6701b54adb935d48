-- The wells whose six measures are all finite.
SELECT well_id AS id, lease_id, [east_ft, north_ft, ground_ft, depth_ft, casing_ft, flow_gpm] AS v
FROM wells
WHERE isfinite(east_ft) AND isfinite(north_ft) AND isfinite(ground_ft)
  AND isfinite(depth_ft) AND isfinite(casing_ft) AND isfinite(flow_gpm)

-- One row per cell of the crash reports, with null as empty, leaving out rows that repeat the header.
SELECT row_id, column_name, cell
FROM (
    UNPIVOT (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM crashes)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE cell
)
QUALIFY bool_or(cell <> column_name) OVER (PARTITION BY row_id)

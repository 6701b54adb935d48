-- The lines that have a blank cell, numbered among all lines of their file.
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS row_no,
       len(cells)::INTEGER AS n_cells,
       len([cell FOR cell IN cells IF cell NOT IN ('', '""')])::INTEGER AS n_present
FROM ${parsed_lines}
QUALIFY n_present < n_cells

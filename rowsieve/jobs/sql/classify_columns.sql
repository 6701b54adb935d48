-- The class of every file column. The header adds a null cell, so that columns without data get a row too.
WITH file_cells AS (
    SELECT file_id,
           generate_subscripts(cells, 1)::INTEGER AS col_no,
           unnest(column_names) AS column_name,
           unnest(CASE WHEN status = 'data' THEN cells END) AS cell
    FROM ${parsed_lines}
    WHERE status IN ('header', 'data')
)
SELECT file_id, col_no, column_name,
       count(cell) AS n_rows,
       count(*) FILTER (regexp_full_match(cell, '(?i)([\s\v]*[+-]?nan[\s\v]*)?')) AS n_missing,
       count(DISTINCT cell) FILTER (
           NOT regexp_full_match(cell, '(?i)([\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)[\s\v]*)?')
       ) AS n_non_numbers,
       CASE WHEN 10 * n_missing > n_rows THEN 'sparse'
            WHEN n_non_numbers = 0 THEN 'numeric'
            WHEN n_non_numbers <= 10 THEN 'categorical'
            ELSE 'text' END AS column_class
FROM file_cells
GROUP BY file_id, col_no, column_name

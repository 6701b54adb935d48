-- Every exported line with its cells, its file's column names and its status.
WITH separated AS (
    SELECT line_id, file_id, line, CASE WHEN file_format = 'csv' THEN ',' ELSE chr(9) END AS sep,
           '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)' || sep AS cell_pattern
    FROM export_lines LEFT JOIN export_files USING (file_id)
),
cut AS (
    SELECT line_id, file_id, line,
           CASE WHEN line <> '' AND regexp_full_match(line || sep, '(?:' || cell_pattern || ')+') THEN [
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line || sep, cell_pattern, 1)
           ] END AS cells
    FROM separated
),
headers AS (
    SELECT file_id, min(line_id) AS header_id, arg_min(cells, line_id) AS column_names
    FROM cut WHERE cells IS NOT NULL GROUP BY file_id
)
SELECT line_id, file_id, cells, column_names,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN cells IS NULL THEN 'broken'
            WHEN line_id = header_id THEN 'header'
            WHEN len(cells) < len(column_names) THEN 'short'
            WHEN len(cells) > len(column_names) THEN 'long'
            WHEN cells = column_names THEN 'header_repeat'
            ELSE 'data' END AS status
FROM cut LEFT JOIN headers USING (file_id)

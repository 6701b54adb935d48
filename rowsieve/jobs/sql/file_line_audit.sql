-- Each file's lines by status.
SELECT file_id,
       count(line_id) AS n_lines,
       max(len(column_names))::INTEGER AS n_columns,
       count(*) FILTER (status = 'data') AS n_data,
       count(*) FILTER (status = 'header_repeat') AS n_header_repeats,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'long') AS n_long,
       count(*) FILTER (status = 'broken') AS n_broken,
       count(*) FILTER (status = 'empty') AS n_empty
FROM ${parsed_lines} FULL JOIN export_files USING (file_id)
GROUP BY file_id

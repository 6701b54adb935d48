-- Each crash column's missing cells by district and month.
SELECT coalesce(district, '') AS district,
       CASE WHEN regexp_full_match(crash_date, '\d{4}-\d\d-\d\d') AND try_cast(crash_date AS DATE) >= '0001-01-01'
            THEN crash_date[:7] ELSE 'unknown' END AS crash_month,
       column_name,
       count(*) AS n_rows,
       count(*) FILTER (regexp_full_match(cell, '(?i)([\s\v]*[+-]?nan[\s\v]*)?')) AS n_missing,
       10 * n_missing > n_rows AS over_limit
FROM ${crash_cells} JOIN crashes USING (row_id)
GROUP BY 1, 2, 3

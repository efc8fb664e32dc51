-- Each trust's rows in the cleaned loan panel, without and with the newest quarter.
WITH older_lines AS MATERIALIZED (
    FROM index_lines WHERE source_file[1:6] <> {{newest_quarter}}
), earlier AS (
    WITH index_lines AS (FROM older_lines) SELECT * FROM {{loan_panel_build}}
), later AS {{loan_panel_build}}
SELECT CIK AS cik, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped' ELSE 'stays' END
           AS status
FROM (SELECT CIK, true AS is_old FROM earlier UNION ALL SELECT CIK, false FROM later)
GROUP BY CIK

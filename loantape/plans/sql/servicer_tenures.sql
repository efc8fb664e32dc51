-- Each stretch of a loan's history with one servicer.
WITH serviced AS (
    SELECT loan_id, report_month,
           upper(regexp_replace(trim(servicer_name, ' '), ' +', ' ', 'g')) AS servicer,
           row_number() OVER (PARTITION BY loan_id ORDER BY report_month)
           - row_number() OVER (PARTITION BY loan_id, servicer ORDER BY report_month) AS stretch
    FROM loan_months
    WHERE servicer <> ''
)
SELECT loan_id, min(report_month) AS valid_from, lead(valid_from) OVER in_order AS valid_until,
       servicer, lag(servicer) OVER in_order AS previous_servicer, count(*) AS months_seen
FROM serviced
GROUP BY loan_id, servicer, stretch
WINDOW in_order AS (PARTITION BY loan_id ORDER BY min(report_month))

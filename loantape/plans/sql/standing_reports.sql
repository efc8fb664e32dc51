-- The last filed report of each loan and period.
SELECT * EXCLUDE (stored_at)
FROM loan_reports
QUALIFY row_number() OVER (PARTITION BY loan_id, period_begin, period_end
                           ORDER BY date_filed DESC, report_id DESC) = 1

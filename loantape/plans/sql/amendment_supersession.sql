-- The standing reports, with how many versions their period has had and since when.
SELECT loan_id, period_begin, period_end, report_id, form_type, date_filed, accession,
       original_amount, ending_balance, payment_status,
       count(DISTINCT report_id) OVER same_period AS versions,
       min(date_filed) OVER same_period AS first_filed
FROM loan_reports
WINDOW same_period AS (PARTITION BY loan_id, period_begin, period_end)
QUALIFY row_number() OVER (same_period ORDER BY date_filed DESC, report_id DESC) = 1

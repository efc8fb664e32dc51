-- Each day's last report of a loan period, and the dates between which it stood.
SELECT report_id, loan_id, period_begin, period_end,
       (row_number() OVER by_day)::INTEGER AS version_no,
       date_filed AS known_from, lead(date_filed) OVER by_day AS known_until,
       accession, original_amount, ending_balance, payment_status
FROM (SELECT DISTINCT ON (loan_id, period_begin, period_end, date_filed) *
      FROM loan_reports ORDER BY report_id DESC)
WINDOW by_day AS (PARTITION BY loan_id, period_begin, period_end ORDER BY date_filed)

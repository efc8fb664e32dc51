-- Each trust's stored loan rows, by what the cleaning does to them.
WITH classed AS (
    SELECT cik, loan_id, report_id,
           CASE WHEN report_id NOT IN (SELECT report_id FROM standing_reports) THEN 'superseded'
                WHEN isfinite(original_amount) IS NOT TRUE THEN 'no_amount'
                WHEN report_id IN (SELECT report_id FROM clean_loans) THEN 'kept'
                ELSE 'inconsistent' END AS fate
    FROM loan_reports
)
SELECT cik, count(*) AS input_rows, count(*) - count(DISTINCT report_id) AS exact_repeats,
       count(DISTINCT report_id) FILTER (fate = 'superseded') AS superseded,
       count(DISTINCT report_id) FILTER (fate = 'no_amount') AS no_amount,
       count(DISTINCT report_id) FILTER (fate = 'inconsistent') AS inconsistent_amount,
       count(DISTINCT report_id) FILTER (fate = 'kept') AS kept,
       count(DISTINCT loan_id) FILTER (loan_id NOT IN (SELECT loan_id FROM clean_loans))
           AS loans_lost
FROM classed
GROUP BY cik

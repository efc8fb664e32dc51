-- The rows of the three combined tables, numbered within each trust.
WITH first_reports AS (
    SELECT loan_id, min((date_filed, report_id)) AS first_seen FROM loan_reports GROUP BY loan_id
), all_rows AS (
    SELECT 'loan' AS table_name, cik, date_filed, accession, loan_id, report_id FROM clean_loans
    UNION ALL SELECT 'prop', cik, date_filed, accession, loan_id, report_id FROM clean_properties
    UNION ALL SELECT 'failed', cik, date_filed, accession, NULL, NULL FROM failed_reports
)
SELECT table_name, cik,
       row_number() OVER (PARTITION BY table_name, cik
                          ORDER BY first_seen, date_filed, report_id, accession) AS row_no,
       date_filed, accession, loan_id, report_id
FROM all_rows LEFT JOIN first_reports USING (loan_id)

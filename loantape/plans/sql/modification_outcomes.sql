-- The year after each loan's first modification.
WITH modified AS (
    SELECT DISTINCT ON (loan_id)
           loan_id, report_month AS modified_month, modification_codes, ending_balance AS balance
    FROM loan_months
    WHERE modification_codes <> ''
    ORDER BY report_month
), history AS (
    SELECT modified.*, report_month, payment_status, is_delinquent,
           datediff('month', modified_month, report_month) BETWEEN 1 AND 12 AS is_followed
    FROM modified JOIN loan_months USING (loan_id)
)
SELECT loan_id, modified_month, modification_codes, balance,
       last(payment_status ORDER BY report_month) FILTER (report_month < modified_month)
           AS status_before,
       count(*) FILTER (is_followed) AS months_followed,
       count(*) FILTER (is_followed AND is_delinquent) AS delinquent_months,
       min(report_month) FILTER (is_followed AND payment_status = '3') AS default_month
FROM history
GROUP BY loan_id, modified_month, modification_codes, balance

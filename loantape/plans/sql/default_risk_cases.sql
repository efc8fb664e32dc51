-- The performing loan months of 2024, and whether a default followed within a year.
SELECT loan_id, report_month,
       EXISTS (FROM loan_months later
               WHERE later.loan_id = m.loan_id AND later.payment_status = '3'
                 AND datediff('month', m.report_month, later.report_month) BETWEEN 1 AND 12)
           AS defaulted
FROM loan_months m
WHERE payment_status IN ('0', 'B') AND ending_balance > 0 AND year(report_month) = 2024

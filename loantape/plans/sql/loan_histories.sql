-- Each loan's life in one row.
SELECT loan_id, arg_max(cik, report_month) AS cik, min(report_month) AS first_month,
       max(report_month) AS last_month, count(*) AS months_seen,
       count(*) FILTER (is_delinquent) AS delinquent_months,
       min(report_month) FILTER (payment_status = '3') AS first_default,
       arg_max(ending_balance, report_month) AS last_balance,
       coalesce(sum(realized_loss), 0) AS total_loss,
       CASE WHEN last_balance IS DISTINCT FROM 0 THEN 'open'
            WHEN bool_or(realized_loss > 0) THEN 'loss'
            WHEN last(prepaid_principal ORDER BY report_month)
                     FILTER (ending_balance IS NOT NULL) > 0 THEN 'prepaid'
            ELSE 'repaid' END AS outcome
FROM loan_months
GROUP BY loan_id

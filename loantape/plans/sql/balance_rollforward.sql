-- Each trust's monthly change in balance, by cause.
WITH moves AS (
    SELECT *, lag(ending_balance) OVER (PARTITION BY loan_id ORDER BY report_month) AS opening,
           opening - coalesce(prepaid_principal, 0) - coalesce(realized_loss, 0) - ending_balance
               AS rest
    FROM loan_months
    WHERE ending_balance IS NOT NULL
)
SELECT cik, report_month, count(*) AS loans, coalesce(sum(opening), 0) AS opening_balance,
       sum(if(opening IS NULL, ending_balance, 0)) AS entered, sum(greatest(rest, 0)) AS repaid,
       coalesce(sum(prepaid_principal) FILTER (opening IS NOT NULL), 0) AS prepaid,
       coalesce(sum(realized_loss) FILTER (opening IS NOT NULL), 0) AS written_off,
       sum(greatest(-rest, 0)) AS unexplained_growth, sum(ending_balance) AS closing_balance
FROM moves
GROUP BY cik, report_month

-- How much each trust's monthly balance depends on its largest loans.
SELECT cik, report_month, count(*) AS loans, sum(ending_balance) AS balance,
       first(loan_id ORDER BY ending_balance DESC, loan_id) AS largest_loan,
       list_sum(max(ending_balance, 10)) / balance AS top10_share,
       sum(ending_balance * ending_balance) / (balance * balance) AS concentration
FROM loan_months
WHERE ending_balance > 0
GROUP BY cik, report_month

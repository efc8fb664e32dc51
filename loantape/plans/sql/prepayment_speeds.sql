-- The share of the opening balance prepaid each month, by origination year.
SELECT year(m.origination_date)::INTEGER AS vintage, m.report_month, count(*) AS loans,
       sum(was.ending_balance) AS opening_balance, sum(greatest(m.prepaid_principal, 0)) AS prepaid,
       least(prepaid / opening_balance, 1) AS monthly_rate,
       1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM loan_months m
JOIN loan_months was
  ON was.loan_id = m.loan_id AND m.report_month = was.report_month + INTERVAL 1 MONTH
WHERE was.ending_balance > 0
GROUP BY vintage, m.report_month

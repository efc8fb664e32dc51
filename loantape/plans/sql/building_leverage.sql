-- The monthly debt on each building that backs several outstanding loans.
SELECT group_id, report_month, count(*) AS loans, count(DISTINCT cik) AS trusts,
       sum(ending_balance) AS balance, max(appraisal) AS valuation,
       max(ending_balance) / max(appraisal) AS largest_loan_to_value,
       balance / max(appraisal) AS combined_loan_to_value
FROM (SELECT *, if(valuation > 0, valuation, NULL) AS appraisal FROM loan_months)
JOIN shared_collateral_groups ON property_id = loan_id
WHERE ending_balance > 0
GROUP BY group_id, report_month
HAVING loans > 1

-- Each month's exposure by state and property type, with subtotals.
SELECT report_month,
       ['state_type', 'state', 'type', 'total'][grouping(state_code, property_type) + 1] AS grain,
       state_code, property_type, count(*) AS loans, count(DISTINCT cik) AS trusts,
       sum(ending_balance) AS balance,
       sum(if(is_delinquent, ending_balance, 0)) AS delinquent_balance
FROM loan_months
WHERE ending_balance > 0
GROUP BY report_month, CUBE (state_code, property_type)

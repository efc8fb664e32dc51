-- All loan-to-value ratios of each property type and year, against which estimates are ranked.
SELECT property_type, year(report_month)::INTEGER AS report_year,
       list_sort(list(ending_balance / valuation)) AS ratios
FROM loan_months
WHERE ending_balance > 0 AND valuation > 0
GROUP BY property_type, report_year

-- The loans' last balances by property type and year of maturity.
SELECT property_type, year(maturity_date)::INTEGER AS maturity_year, count(*) AS loans,
       sum(ending_balance) AS balance,
       sum(interest_rate * ending_balance) / sum(ending_balance) FILTER (interest_rate IS NOT NULL)
           AS weighted_rate,
       sum(balance) OVER (PARTITION BY property_type ORDER BY maturity_year NULLS LAST)
       / sum(balance) OVER (PARTITION BY property_type) AS cumulative_share
FROM (SELECT DISTINCT ON (loan_id) * FROM loan_months ORDER BY report_month DESC)
WHERE ending_balance > 0
GROUP BY property_type, maturity_year

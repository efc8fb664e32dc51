-- Survival by origination year and age.
WITH ages AS (
    SELECT year(origination_date)::INTEGER AS vintage,
           datediff('month', origination_date, report_month)::INTEGER AS age_months,
           count(*) AS at_risk, count(*) FILTER (payment_status = '3') AS new_defaults
    FROM loan_months JOIN loan_histories USING (loan_id)
    WHERE report_month <= coalesce(first_default, last_month) AND age_months >= 0
    GROUP BY vintage, age_months
)
SELECT *,
       product(1 - new_defaults / at_risk) OVER (PARTITION BY vintage ORDER BY age_months)
           AS survival,
       1 - survival AS cumulative_default
FROM ages

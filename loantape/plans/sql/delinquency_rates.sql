-- The delinquent share of the balance by property type, monthly and over twelve months.
WITH monthly AS (
    SELECT property_type, report_month, count(*) AS loans,
           count(*) FILTER (is_delinquent) AS delinquent_loans, sum(ending_balance) AS balance,
           sum(if(is_delinquent, ending_balance, 0)) AS late
    FROM loan_months
    WHERE ending_balance > 0
    GROUP BY property_type, report_month
)
SELECT * EXCLUDE (late), late / balance AS delinquent_share,
       sum(late) OVER past_year / sum(balance) OVER past_year AS trailing_share
FROM monthly
WINDOW past_year AS (PARTITION BY property_type ORDER BY report_month
                     RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)

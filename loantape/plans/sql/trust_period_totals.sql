-- Each trust's cleaned loans and their amounts per period end.
SELECT cik, period_end, count(*) AS loan_rows, count(DISTINCT loan_id) AS loans,
       sum(original_amount) AS original_amount, sum(balance) AS ending_balance,
       sum(rate * balance) FILTER (balance > 0)
       / sum(balance) FILTER (balance > 0 AND rate IS NOT NULL) AS weighted_rate
FROM (SELECT *, if(isfinite(ending_balance), ending_balance, NULL) AS balance,
             if(isfinite(interest_rate), interest_rate, NULL) AS rate
      FROM clean_loans)
GROUP BY cik, period_end

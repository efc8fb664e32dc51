-- Each outstanding loan's ratios, from the latest property figures known that month.
SELECT loan_id, report_month, last_value(noi IGNORE NULLS) OVER so_far AS known_noi,
       last_value(if(valuation > 0, valuation, NULL) IGNORE NULLS) OVER so_far AS known_valuation,
       if(scheduled_payment > 0, known_noi / (12 * scheduled_payment), NULL) AS debt_coverage,
       ending_balance / known_valuation AS loan_to_value, known_noi / ending_balance AS debt_yield
FROM loan_months
WINDOW so_far AS (PARTITION BY loan_id ORDER BY report_month)
QUALIFY ending_balance > 0

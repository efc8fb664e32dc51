-- Every month of each loan's life, with bad or missing values taken from its nearest good ones.
WITH calendar AS (
    SELECT loan_id,
           unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE
               AS report_month
    FROM loan_months
    GROUP BY loan_id
), judged AS (
    SELECT *, report_id IS NOT NULL AS reported, 12 * year(report_month) + month(report_month) AS n,
           if(ending_balance BETWEEN 0 AND 2 * original_amount,
              {'n': n, 'owed': ending_balance}, NULL) AS point,
           if(payment_status IN ('0', 'B', '1', '2', '3'), payment_status, NULL) AS status,
           if(occupancy > 1, occupancy / 100, occupancy) AS share
    FROM calendar LEFT JOIN loan_months USING (loan_id, report_month)
), carried AS (
    SELECT *, last_value(cik IGNORE NULLS) OVER past AS last_cik,
           last_value(point IGNORE NULLS) OVER past AS a,
           first_value(point IGNORE NULLS) OVER future AS b,
           last_value(status IGNORE NULLS) OVER past AS new_status,
           last_value(if(valuation > 0, valuation, NULL) IGNORE NULLS) OVER past AS new_valuation,
           last_value(if(share BETWEEN 0 AND 1, share, NULL) IGNORE NULLS) OVER past AS new_share,
           last_value(noi IGNORE NULLS) OVER past AS new_noi
    FROM judged
    WINDOW past AS (PARTITION BY loan_id ORDER BY n),
           future AS (PARTITION BY loan_id ORDER BY n
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
    SELECT *,
           if(b.n > a.n, a.owed + (b.owed - a.owed) * (n - a.n) / (b.n - a.n), a.owed)
               AS new_balance
    FROM carried
)
SELECT loan_id, report_month, last_cik AS cik, reported, new_balance AS ending_balance,
       new_status AS payment_status, new_valuation AS valuation, new_share AS occupancy,
       new_noi AS noi,
       concat_ws(',', if(new_balance IS DISTINCT FROM f.ending_balance, 'ending_balance', NULL),
                      if(new_status IS DISTINCT FROM f.payment_status, 'payment_status', NULL),
                      if(new_valuation IS DISTINCT FROM f.valuation, 'valuation', NULL),
                      if(new_share IS DISTINCT FROM f.occupancy, 'occupancy', NULL),
                      if(new_noi IS DISTINCT FROM f.noi, 'noi', NULL)) AS repaired_fields
FROM filled f

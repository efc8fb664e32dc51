-- What the three output tables hold for each eligible trust.
WITH trusts AS (
    SELECT cik, trust_name, filings, failed AS failed_filings FROM trust_parse_summary
), loan_totals AS (
    SELECT CIK AS cik, count(*) AS loan_rows, count(DISTINCT loanID) AS loans,
           max(reportingPeriodEndDate) AS last_period
    FROM loan_panel_build
    GROUP BY CIK
)
SELECT trusts.*, coalesce(loan_rows, 0) AS loan_rows,
       (SELECT count(*) FROM property_panel_build p WHERE p.CIK = trusts.cik) AS property_rows,
       coalesce(loans, 0) AS loans, last_period,
       (SELECT sum(endingBalanceAmount) FROM loan_panel_build l
        WHERE l.CIK = trusts.cik AND reportingPeriodEndDate = last_period) AS last_balance
FROM trusts LEFT JOIN loan_totals USING (cik)

-- The share of the last known balance lost in liquidations.
SELECT m.property_type, year(m.report_month)::INTEGER AS loss_year, count(*) AS liquidations,
       sum(m.realized_loss) AS loss, sum(was.ending_balance) AS exposure,
       loss / exposure AS severity, median(m.realized_loss / was.ending_balance) AS median_severity
FROM (FROM loan_months WHERE realized_loss > 0) m
ASOF JOIN (FROM loan_months WHERE ending_balance > 0) was
       ON was.loan_id = m.loan_id AND m.report_month > was.report_month
GROUP BY m.property_type, loss_year

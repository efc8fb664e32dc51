-- The moves between payment states in consecutive months.
WITH states AS (
    SELECT loan_id, report_month, property_type,
           CASE WHEN ending_balance = 0 THEN if(realized_loss > 0, 'loss', 'paid')
                WHEN payment_status IN ('0', 'B') THEN 'current'
                WHEN payment_status = '1' THEN 'late30' WHEN payment_status = '2' THEN 'late60'
                WHEN payment_status = '3' THEN 'late90' END AS state
    FROM loan_months
)
SELECT a.property_type, a.state AS from_state, b.state AS to_state, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.property_type, a.state) AS move_share
FROM states a
JOIN states b ON b.loan_id = a.loan_id AND b.report_month = a.report_month + INTERVAL 1 MONTH
WHERE a.state NOT IN ('paid', 'loss') AND b.state IS NOT NULL
GROUP BY a.property_type, a.state, b.state

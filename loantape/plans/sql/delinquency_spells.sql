-- Each unbroken run of delinquent months, and how it ended.
WITH spells AS (
    SELECT loan_id, min(report_month) AS start_month, max(report_month) AS end_month,
           count(*) AS spell_months, max(payment_status) AS worst_status,
           first(ending_balance ORDER BY report_month) AS start_balance,
           last(ending_balance ORDER BY report_month) AS end_balance
    FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY report_month) AS place
          FROM loan_months WHERE is_delinquent)
    GROUP BY loan_id, report_month - to_months(place::INTEGER)
)
SELECT s.* EXCLUDE (end_balance),
       CASE WHEN end_balance = 0 THEN 'closed' WHEN m.payment_status IN ('0', 'B') THEN 'cured'
            ELSE 'unknown' END AS ended_by
FROM spells s
LEFT JOIN loan_months m ON m.loan_id = s.loan_id AND m.report_month = end_month + INTERVAL 1 MONTH

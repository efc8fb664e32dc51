-- The runs of missing months inside each loan's history.
WITH gaps AS (
    SELECT loan_id, (report_month + INTERVAL 1 MONTH)::DATE AS gap_start,
           (lead(report_month) OVER (PARTITION BY loan_id ORDER BY report_month)
            - INTERVAL 1 MONTH)::DATE AS gap_end,
           (datediff('month', gap_start, gap_end) + 1)::INTEGER AS months_missing, cik
    FROM loan_months
    QUALIFY months_missing > 0
)
SELECT *, NOT EXISTS (FROM loan_months m
                      WHERE m.cik = gaps.cik AND m.report_month BETWEEN gap_start AND gap_end)
              AS trust_silent
FROM gaps

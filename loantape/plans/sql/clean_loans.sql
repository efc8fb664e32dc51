-- The standing reports that have their loan's most frequent original amount.
WITH sized AS (
    SELECT *, round_even(original_amount / 100, 0) AS hundreds
    FROM standing_reports
    WHERE isfinite(original_amount)
), usual AS (
    SELECT loan_id, hundreds
    FROM sized
    GROUP BY loan_id, hundreds
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY count(*) DESC, hundreds) = 1
)
SELECT * EXCLUDE (hundreds) FROM sized SEMI JOIN usual USING (loan_id, hundreds)

-- Each version of a loan period that differs from the version before it.
WITH versions AS (
    FROM loan_reports
    QUALIFY row_number() OVER (PARTITION BY loan_id, period_begin, period_end, accession
                               ORDER BY date_filed DESC, report_id DESC) = 1
), paired AS (
    SELECT *, lag(versions) OVER (PARTITION BY loan_id, period_begin, period_end
                                  ORDER BY date_filed, report_id) AS was
    FROM versions
)
SELECT report_id, loan_id, period_begin, period_end, form_type, accession,
       was.accession AS previous_accession, (date_filed - was.date_filed)::INTEGER AS days_later,
       concat_ws(',',
           if(ending_balance IS DISTINCT FROM was.ending_balance, 'ending_balance', NULL),
           if(interest_rate IS DISTINCT FROM was.interest_rate, 'interest_rate', NULL),
           if(maturity_date IS DISTINCT FROM was.maturity_date, 'maturity_date', NULL),
           if(original_amount IS DISTINCT FROM was.original_amount, 'original_amount', NULL),
           if(payment_status IS DISTINCT FROM was.payment_status, 'payment_status', NULL)
       ) AS changed_fields,
       ending_balance - was.ending_balance AS balance_change
FROM paired
WHERE was.report_id IS NOT NULL AND changed_fields <> ''

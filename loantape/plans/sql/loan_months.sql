-- The cleaned loans with their properties, one row per loan and month.
WITH monthly AS (
    SELECT *, date_trunc('month', period_end)::DATE AS report_month
    FROM clean_loans
    WHERE period_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, report_month
                               ORDER BY date_filed DESC, report_id DESC) = 1
), sites AS (
    SELECT DISTINCT report_id, property_type, state_code, valuation, occupancy, noi
    FROM property_reports
)
SELECT loan_id, report_month, cik, report_id, origination_date, maturity_date, original_amount,
       if(isfinite(interest_rate), interest_rate, NULL) AS interest_rate,
       if(isfinite(scheduled_payment), scheduled_payment, NULL) AS scheduled_payment,
       if(isfinite(prepaid_principal), prepaid_principal, NULL) AS prepaid_principal,
       if(isfinite(ending_balance), ending_balance, NULL) AS ending_balance,
       if(isfinite(realized_loss), realized_loss, NULL) AS realized_loss,
       payment_status, coalesce(payment_status IN ('1', '2', '3'), false) AS is_delinquent,
       servicer_name, modification_codes, property_type, upper(state_code) AS state_code,
       if(isfinite(valuation), valuation, NULL) AS valuation,
       if(isfinite(occupancy), occupancy, NULL) AS occupancy,
       if(isfinite(noi), noi, NULL) AS noi
FROM monthly LEFT JOIN sites USING (report_id)

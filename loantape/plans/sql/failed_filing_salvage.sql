-- Each fragment of each failed filing, read alone and then cleaned together with the sound filings.
WITH pieces AS MATERIALIZED (
    SELECT accession AS filing, generate_subscripts(texts, 1)::INTEGER AS fragment_pos,
           '<assetData><assets>' || string_split(unnest(texts), '</assets>')[1]
               || '</assets></assetData>' AS body
    FROM (SELECT accession,
                 list_filter(string_split(string_split(body, '</assetData>')[1], '<assets>')[2:],
                             lambda piece: contains(piece, '</assets>')) AS texts
          FROM submissions SEMI JOIN failed_filings USING (accession))
), readings AS MATERIALIZED (
    WITH submissions AS (SELECT filing || '#' || fragment_pos AS accession, body FROM pieces)
    SELECT * FROM {{submission_loans}}
), fragments AS MATERIALIZED (
    SELECT cik, entry_no, f.accession, fragment_pos, r.reason,
           cik || '-' || loan['assetNumber'].text AS loanID,
           loan['reportingPeriodBeginningDate'].day AS reportingPeriodBeginningDate,
           loan['reportingPeriodEndDate'].day AS reportingPeriodEndDate,
           loan['originalLoanAmount'].amount AS originalLoanAmount,
           loan['endingBalanceAmount'].amount AS endingBalanceAmount,
           loan['paymentStatusCode'].text AS paymentStatusCode,
           site['propertyName'].text AS propertyName,
           site['valuationAmount'].amount AS valuationAmount
    FROM failed_filings f
    JOIN landed_files USING (file_path)
    JOIN pieces ON filing = f.accession
    JOIN readings r ON r.accession = filing || '#' || fragment_pos
    WHERE size_bytes <> 0
), contenders AS (
    SELECT cik, entry_no, fragment_pos, loanID, originalLoanAmount AS amount,
           [reportingPeriodBeginningDate, reportingPeriodEndDate]::VARCHAR AS period
    FROM fragments WHERE loanID IS NOT NULL
    UNION ALL
    SELECT CIK, entry_no, asset_pos, CIK || '-' || assetNumber, originalLoanAmount,
           [reportingPeriodBeginningDate, reportingPeriodEndDate]::VARCHAR
    FROM filing_stamps JOIN loan_extract ON accession = accessionNumber
), winners AS (
    SELECT *, if(isfinite(amount), round_even(amount / 100, 0), NULL) AS hundreds
    FROM contenders
    QUALIFY row_number() OVER (PARTITION BY loanID, period
                               ORDER BY entry_no DESC, fragment_pos DESC) = 1
), votes AS (
    SELECT loanID, hundreds AS usual
    FROM winners WHERE hundreds IS NOT NULL
    GROUP BY loanID, hundreds
    QUALIFY row_number() OVER (PARTITION BY loanID ORDER BY count(*) DESC, hundreds) = 1
), fates AS (
    SELECT cik, entry_no, fragment_pos,
           CASE WHEN NOT coalesce(hundreds = usual, false) THEN 'bad_amount'
                WHEN is_covered THEN 'replaces' ELSE 'fills' END AS fate
    FROM winners
    LEFT JOIN votes USING (loanID)
    LEFT JOIN (SELECT loanID, true AS is_covered,
                      [reportingPeriodBeginningDate, reportingPeriodEndDate]::VARCHAR AS period
               FROM loan_panel_build) USING (loanID, period)
)
SELECT cik, entry_no, accession, fragment_pos,
       coalesce(reason, fate, if(loanID IS NULL, 'not_kept', 'superseded')) AS outcome,
       fragments.* EXCLUDE (cik, entry_no, accession, fragment_pos, reason)
FROM fragments LEFT JOIN fates USING (cik, entry_no, fragment_pos)

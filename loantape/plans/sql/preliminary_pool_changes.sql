-- The loans that differ between the last sound filing up to the prospectus and the first after it.
WITH chosen AS (
    SELECT cik,
           arg_max(e.accession, entry_no) FILTER (date_filed <= prospectus_date) AS preliminary,
           arg_min(e.accession, entry_no) FILTER (date_filed > prospectus_date) AS final
    FROM cmbs_entries e
    JOIN submission_validation USING (accession)
    JOIN (SELECT DISTINCT cik, prospectus_date FROM eligible_filings) USING (cik)
    WHERE is_valid
    GROUP BY cik
    HAVING preliminary IS NOT NULL AND final IS NOT NULL
), amounts AS (
    SELECT accession, assetNumber AS asset_number,
           last(originalLoanAmount ORDER BY asset_pos) AS amount
    FROM loan_extract
    GROUP BY accession, assetNumber
)
SELECT cik, asset_number,
       CASE WHEN b.accession IS NULL THEN 'removed' WHEN a.accession IS NULL THEN 'added'
            WHEN a.amount IS DISTINCT FROM b.amount THEN 'resized' END AS change_type,
       a.amount AS preliminary_amount, b.amount AS final_amount
FROM (FROM chosen JOIN amounts ON accession = preliminary) a
FULL JOIN (FROM chosen JOIN amounts ON accession = final) b USING (cik, asset_number)
WHERE change_type IS NOT NULL

-- What each parsed filing stamps on its rows.
SELECT cik AS CIK, trust_name AS trustName, prospectus_date AS prospectusDate,
       form_type AS formType, date_filed AS dateFiled, accession AS accessionNumber, entry_no
FROM filing_outcomes
WHERE reason IS NULL

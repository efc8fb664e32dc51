-- The property rows that share a loan and a filing with a cleaned loan row.
SELECT * EXCLUDE (stored_at) FROM property_reports SEMI JOIN clean_loans USING (loan_id, accession)

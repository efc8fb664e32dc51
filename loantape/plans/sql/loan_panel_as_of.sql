-- The cleaned loans as they stood at the end of 2024.
WITH known AS MATERIALIZED (FROM loan_reports WHERE date_filed <= DATE '2024-12-31')
SELECT * FROM (WITH loan_reports AS (FROM known) SELECT * FROM {{clean_loans}})

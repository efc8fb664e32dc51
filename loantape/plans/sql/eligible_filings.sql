-- The complete trusts' entries after their prospectus.
SELECT e.*, prospectus_date,
       first_value(company_name) OVER (PARTITION BY cik ORDER BY entry_no DESC) AS trust_name
FROM complete_entries e JOIN prospectus_dates USING (cik)
WHERE date_filed > prospectus_date

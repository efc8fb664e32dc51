-- Each joint filer's number of partners.
SELECT cik, company_name, count(*) AS num_edges, count(*) > 1 AS is_depositor
FROM filing_partners JOIN cmbs_filer_names USING (cik)
GROUP BY cik, company_name

-- The name on each CMBS filer's last entry.
SELECT cik, last(company_name ORDER BY entry_no) AS company_name FROM cmbs_entries GROUP BY cik

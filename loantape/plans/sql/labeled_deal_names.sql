-- Each filer's latest name, labeled by the text of its last asset report.
SELECT cik, company_name,
       regexp_matches(body, '<NumberProperties>|<propertyName>|<propertyAddress>') AS is_cmbs
FROM (SELECT cik, arg_max(COLUMNS('company_name|accession'), place) FROM asset_entries GROUP BY cik)
JOIN submissions USING (accession)
WHERE company_name IS NOT NULL AND body IS NOT NULL

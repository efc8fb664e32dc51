-- The earliest dated final prospectus of each filer of asset reports.
SELECT cik, min(date_filed) AS prospectus_date,
       first(accession ORDER BY date_filed, source_file, line_no) AS accession,
       count(*) AS prospectus_entries
FROM index_entries
WHERE form_type = '424B2' AND date_filed IS NOT NULL AND cik IN (SELECT cik FROM asset_entries)
GROUP BY cik

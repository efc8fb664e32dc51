-- The entries that the newest quarter adds to the company index.
SELECT source_file, line_no, form_type, company_name, cik, date_filed, file_name,
       source_file[1:6] <> (FROM newest_quarter) AS backfilled
FROM index_entries
WHERE cik IN (SELECT cik FROM asset_entries)
  AND (source_file[1:6] = (FROM newest_quarter)
       OR cik NOT IN (SELECT cik FROM asset_entries WHERE source_file[1:6] < (FROM newest_quarter)))

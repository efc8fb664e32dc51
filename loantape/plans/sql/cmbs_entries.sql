-- The CMBS index, with the path at which each entry's file is expected.
SELECT cik, row_number() OVER (PARTITION BY cik ORDER BY place) AS entry_no,
       form_type, company_name, date_filed, file_name, accession,
       'raw/' || cik || '/' || string_split(file_name, '/')[-1] AS file_path
FROM asset_entries
WHERE keyword IS NULL AND cik IN (SELECT cik FROM deal_classification WHERE is_cmbs)

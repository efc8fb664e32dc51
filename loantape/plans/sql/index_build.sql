-- The company index: all entries of the filers of asset reports.
SELECT cik,
       row_number() OVER (PARTITION BY cik ORDER BY date_filed NULLS LAST, source_file, line_no)
           AS entry_no,
       form_type, company_name, date_filed, file_name,
       coalesce(form_type IN ('ABS-EE', 'ABS-EE/A'), false) AND file_name IS NOT NULL
           AS in_asset_index
FROM index_entries
WHERE cik IN (SELECT cik FROM asset_entries)

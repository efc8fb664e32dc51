-- The asset reports, each with its place in its filer's index order and its vehicle keyword.
SELECT *,
       row_number() OVER (PARTITION BY cik ORDER BY date_filed NULLS LAST, source_file, line_no)
           AS place,
       list_filter(['AUTO', 'VEHICLE', 'CARMAX', 'TOYOTA', 'FORD', 'HYUNDAI', 'HONDA', 'NISSAN',
                    'DAIMLER', 'MERCEDES', 'HARLEY-DAVIDSON', 'VOLKSWAGEN'],
                   lambda word: contains(upper(company_name), word))[1] AS keyword
FROM index_entries
WHERE form_type IN ('ABS-EE', 'ABS-EE/A') AND cik IS NOT NULL AND file_name IS NOT NULL

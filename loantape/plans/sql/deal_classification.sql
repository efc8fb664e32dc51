-- Each screened filer, classified by the text of its newest asset report.
WITH newest AS (
    SELECT cik, arg_max(COLUMNS('form_type|company_name|date_filed|file_name|accession'), place)
    FROM asset_entries
    WHERE keyword IS NULL
    GROUP BY cik
)
SELECT cik, form_type, company_name, date_filed, file_name, body IS NOT NULL AS available,
       regexp_matches(body, '<NumberProperties>|<propertyName>|<propertyAddress>') AS is_cmbs
FROM newest LEFT JOIN submissions USING (accession)

-- The entries of all valid index files.
SELECT source_file, line_no, form_type, company_name,
       CASE WHEN length(cik_text) < 10 THEN lpad(cik_text, 10, '0') ELSE cik_text END AS cik,
       date_filed, file_name,
       regexp_replace(string_split(file_name, '/')[-1], '\.txt$', '') AS accession
FROM index_fields
WHERE ends_with(source_file, 'form.idx')

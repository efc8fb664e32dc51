-- The five stripped texts of each entry line in a valid file.
SELECT source_file, line_no,
       nullif(trim(line_text[1:16], E' \t\r'), '') AS form_type,
       nullif(trim(line_text[17:78], E' \t\r'), '') AS company_name,
       nullif(trim(line_text[79:90], E' \t\r'), '') AS cik_text,
       nullif(trim(line_text[91:102], E' \t\r'), '') AS date_text,
       nullif(trim(line_text[103:], E' \t\r'), '') AS file_name,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS date_filed
FROM index_lines JOIN index_headers USING (source_file)
WHERE is_valid AND line_no > rule_line
  AND coalesce(form_type, company_name, cik_text, date_text, file_name) IS NOT NULL

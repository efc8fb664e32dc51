-- The faults of each file in the index folder.
SELECT source_file, ends_with(source_file, 'form.idx') AS is_index, line_count, is_valid,
       count(line_no) AS entries,
       count(line_no) FILTER (
           form_type || company_name || cik_text || date_text || file_name IS NULL
       ) AS incomplete_entries,
       count(date_text) - count(date_filed) AS bad_dates,
       entries - count(DISTINCT [form_type, company_name, cik_text, date_text, file_name])
                     FILTER (line_no IS NOT NULL) AS repeated_entries
FROM index_headers LEFT JOIN index_fields USING (source_file)
GROUP BY source_file, line_count, is_valid

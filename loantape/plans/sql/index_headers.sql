-- Per file in the index folder, where its entries start and whether a header comes first.
SELECT source_file,
       count(*) AS line_count,
       min(line_no) FILTER (regexp_matches(line_text, '^\s*---')) AS rule_line,
       coalesce(min(line_no) FILTER (regexp_matches(line_text, '^\s*Form Type')) < rule_line, false)
           AS is_valid
FROM index_lines
GROUP BY source_file

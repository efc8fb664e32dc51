-- The quarters from 2016 Q4 to 2026 Q1 that have no index file.
SELECT year(day)::INTEGER AS index_year, quarter(day)::INTEGER AS quarter_no,
       day::DATE AS quarter_start,
       format('{}Q{}_form.idx', year(day), quarter(day)) AS file_name,
       format('https://archive.example/full-index/{}/QTR{}/form.idx', year(day), quarter(day))
           AS file_url
FROM generate_series(DATE '2016-10-01', DATE '2026-01-01', INTERVAL 3 MONTH) AS calendar(day)
WHERE file_name NOT IN (SELECT source_file FROM index_lines)

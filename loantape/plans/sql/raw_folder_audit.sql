-- Each expected or landed path, and how it stands.
SELECT file_path,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN count(cik) = 0 THEN 'unlisted'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'landed' END AS status,
       count(cik) AS entries, size_bytes, landed_at
FROM cmbs_entries FULL JOIN landed_files USING (file_path)
GROUP BY file_path, size_bytes, landed_at

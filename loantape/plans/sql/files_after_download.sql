-- The raw folder once the pending filings have been fetched.
SELECT file_path, size_bytes FROM landed_files
UNION
SELECT file_path, strlen(body)
FROM cmbs_entries ANTI JOIN landed_files USING (file_path) JOIN submissions USING (accession)
WHERE body IS NOT NULL

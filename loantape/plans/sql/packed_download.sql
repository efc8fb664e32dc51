-- The size and digest of each filing that a download adds to the raw folder.
SELECT DISTINCT cik, accession, strlen(body) AS size_bytes, sha256(body) AS text_sha256
FROM cmbs_entries ANTI JOIN landed_files USING (file_path) JOIN submissions USING (accession)
WHERE body <> '' AND regexp_full_match(file_path, 'raw/\d{10}/[^/]+\.txt')

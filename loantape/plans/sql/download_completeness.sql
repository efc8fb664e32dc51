-- The share of each trust's entries that has landed.
SELECT cik, count(*) AS filings, count(size_bytes) AS landed, landed / filings AS landed_share,
       landed = filings AS is_complete
FROM trust_entries LEFT JOIN landed_files USING (file_path)
GROUP BY cik

-- The CMBS entries whose file has not landed.
SELECT * EXCLUDE (entry_no, success) FROM filing_download

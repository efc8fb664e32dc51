-- Each eligible filing, with the reason for which it failed, if it did.
SELECT f.*,
       if(size_bytes = 0 OR is_valid IS NULL, 'no_asset_block', reason) AS reason
FROM eligible_filings f
JOIN landed_files USING (file_path)
LEFT JOIN submission_validation USING (accession)

-- The entries of the trusts that have landed in full.
SELECT * FROM trust_entries WHERE cik IN (SELECT cik FROM download_completeness WHERE is_complete)

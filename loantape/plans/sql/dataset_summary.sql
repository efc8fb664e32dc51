-- The size of the final data set.
SELECT count(*) AS filings, count(DISTINCT cik) AS trusts,
       min(date_filed) AS first_filed, max(date_filed) AS last_filed
FROM eligible_filings

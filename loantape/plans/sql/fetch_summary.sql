-- The totals of the download.
SELECT count(*) AS attempted, count(*) FILTER (success) AS successful,
       attempted - successful AS failed,
       round_even(successful * 10000 / nullif(attempted, 0), 0) / 100 AS percent_successful
FROM filing_download

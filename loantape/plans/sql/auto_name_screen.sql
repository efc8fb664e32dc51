-- Each name of each filer of asset reports, and what the keyword screen does to it.
SELECT cik, company_name, count(*) AS entries, keyword, keyword IS NOT NULL AS is_auto,
       bool_and(keyword IS NOT NULL) OVER (PARTITION BY cik) AS filer_dropped
FROM asset_entries
GROUP BY cik, company_name, keyword

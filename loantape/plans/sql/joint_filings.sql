-- The filers of each CMBS filing that has several.
SELECT accession, cik, count(*) OVER (PARTITION BY accession) AS filers
FROM (SELECT DISTINCT accession, cik FROM cmbs_entries)
QUALIFY filers > 1

-- What is left after each selection rule.
WITH stages(stage_no, stage) AS (
    VALUES (1, 'index'), (2, 'asset_forms'), (3, 'name_screen'), (4, 'cmbs'), (5, 'trusts'),
           (6, 'complete'), (7, 'eligible')
), remaining(stage_no, cik, accession, entry) AS (
    SELECT 1, cik, accession, 1 FROM index_entries
    UNION ALL SELECT 2, cik, accession, 1 FROM asset_entries
    UNION ALL SELECT 3, cik, accession, 1 FROM asset_entries WHERE keyword IS NULL
    UNION ALL SELECT 4, cik, accession, 1 FROM cmbs_entries
    UNION ALL SELECT 5, cik, accession, 1 FROM trust_entries
    UNION ALL SELECT 6, cik, accession, 1 FROM complete_entries
    UNION ALL SELECT 7, cik, accession, 1 FROM eligible_filings
)
SELECT stage_no, stage, count(entry) AS entries, count(DISTINCT cik) AS filers,
       count(DISTINCT accession) AS filings
FROM stages LEFT JOIN remaining USING (stage_no)
GROUP BY stage_no, stage

-- The filers that chains of joint filings connect, by transitive closure.
WITH RECURSIVE reached(cik, member) AS (
    SELECT cik, cik FROM cmbs_filer_names
    UNION
    SELECT r.cik, p.other_cik FROM reached r JOIN filing_partners p ON p.cik = r.member
)
SELECT cik, min(member) AS family_id, count(*) AS family_size,
       count(*) FILTER (member IN (SELECT cik FROM depositor_degree WHERE is_depositor))
           AS family_depositors
FROM reached
GROUP BY cik

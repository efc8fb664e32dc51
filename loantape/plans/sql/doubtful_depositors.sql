-- The flagged filers that have a better connected partner on every one of their joint filings.
WITH seats AS (
    SELECT *, max(num_edges) OVER (PARTITION BY accession) AS most_edges
    FROM joint_filings JOIN depositor_degree USING (cik)
)
SELECT cik, company_name, num_edges, min(most_edges) AS hub_edges, count(*) AS joint_filings
FROM seats
WHERE is_depositor
GROUP BY cik, company_name, num_edges
HAVING num_edges < hub_edges

-- Each filer with each of its partners, in both directions.
SELECT a.cik, b.cik AS other_cik, count(*) AS joint_filings
FROM joint_filings a JOIN joint_filings b ON a.accession = b.accession AND a.cik <> b.cik
GROUP BY a.cik, b.cik

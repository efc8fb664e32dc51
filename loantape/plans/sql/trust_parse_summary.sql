-- Each eligible trust's parsed and failed filings.
SELECT cik, trust_name, count(*) AS filings, filings - count(reason) AS parsed,
       count(reason) AS failed, max(date_filed) FILTER (reason IS NULL) AS last_parsed
FROM filing_outcomes
GROUP BY cik, trust_name

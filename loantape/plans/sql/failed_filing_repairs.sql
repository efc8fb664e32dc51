-- Each failed filing with the earliest other amendment of its trust on or after it.
SELECT f.cik, f.accession, failed_on,
       first(r.accession ORDER BY r.date_filed, r.accession) AS amendment_accession,
       min(r.date_filed) AS amended_on, (amended_on - failed_on)::INTEGER AS days_to_amendment
FROM (SELECT cik, accession, min(date_filed) AS failed_on FROM failed_reports GROUP BY ALL) f
LEFT JOIN (FROM loan_reports WHERE form_type = 'ABS-EE/A') r
       ON r.cik = f.cik AND r.accession <> f.accession AND r.date_filed >= failed_on
GROUP BY f.cik, f.accession, failed_on

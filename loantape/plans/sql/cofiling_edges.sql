-- Each two filers that share a filing.
SELECT * FROM filing_partners WHERE cik < other_cik

-- The eligible filings that failed. The failure log adds a detail in free text.
SELECT * EXCLUDE (trust_name) FROM filing_outcomes WHERE reason IS NOT NULL

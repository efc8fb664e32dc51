-- The tags of loans and their properties that the dictionary lacks.
SELECT e.sheet, tag AS tag_name, count(*) AS occurrences, count(DISTINCT accession) AS filings,
       count(DISTINCT sender_cik) AS senders,
       make_timestamp(epoch_us(min(accepted_at)))::DATE AS first_seen,
       make_timestamp(epoch_us(max(accepted_at)))::DATE AS last_seen
FROM asset_elements e
JOIN asset_records USING (accession, asset_pos)
JOIN submissions USING (accession)
ANTI JOIN data_dictionary d ON d.sheet = e.sheet AND d.variable_name = tag
WHERE is_loan AND (e.sheet = 'property' OR (e.sheet = 'loan' AND tag <> 'property'))
GROUP BY e.sheet, tag

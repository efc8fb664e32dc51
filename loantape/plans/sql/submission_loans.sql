-- Each submission's failure, or else its kept loans with their tags and their property's.
SELECT accession, reason, asset_pos, loan, site
FROM submission_validation LEFT JOIN sound_loans USING (accession)

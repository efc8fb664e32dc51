-- Each kept loan of a sound submission, with its tags and its first property's as maps.
SELECT accession, asset_pos,
       map_from_entries(list((tag, t)) FILTER (sheet = 'loan')) AS loan,
       map_from_entries(list((tag, t)) FILTER (sheet = 'property')) AS site
FROM typed_tags t
WHERE accession IN (SELECT accession FROM submission_validation WHERE is_valid)
GROUP BY accession, asset_pos

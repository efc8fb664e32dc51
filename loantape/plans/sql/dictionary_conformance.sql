-- How often each declared tag is absent, empty, unreadable or readable among the kept loans.
SELECT d.sheet, variable_name, d.data_type,
       (SELECT count(*) FROM asset_records WHERE is_kept) - count(tag) AS absent_count,
       count(*) FILTER (is_empty) AS empty_count,
       count(*) FILTER (is_unreadable) AS unreadable_count,
       count(tag) - empty_count - unreadable_count AS readable_count
FROM data_dictionary d LEFT JOIN typed_tags t
    ON t.sheet = if(variable_name = 'assetNumber', 'loan', d.sheet) AND t.tag = variable_name
WHERE variable_name NOT IN ('CIK', 'trustName', 'prospectusDate', 'formType', 'dateFiled',
                            'accessionNumber', 'loanID', 'propertyID')
GROUP BY d.sheet, variable_name, d.data_type

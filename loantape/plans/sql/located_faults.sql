-- Every fault of the submissions that fail, but for its line and its description.
SELECT accession, reason, NULL::INTEGER AS asset_pos, NULL AS sheet, NULL AS tag_name,
       NULL AS bad_value
FROM submission_validation
WHERE reason IN ('no_asset_block', 'malformed_xml', 'no_assets')
UNION ALL
SELECT accession, 'missing_asset_number', asset_pos, 'loan', 'assetNumber', NULL
FROM asset_records
WHERE is_loan AND asset_number IS NULL
UNION ALL
SELECT accession, 'bad_property_count', asset_pos, 'loan', tag, value
FROM asset_records JOIN asset_elements USING (accession, asset_pos)
WHERE is_loan AND property_count IS NULL
  AND depth = 3 AND tag IN ('NumberProperties', 'NumberPropertiesSecuritization')
QUALIFY row_number() OVER (PARTITION BY accession, asset_pos ORDER BY tag, place DESC) = 1
UNION ALL
SELECT accession, 'bad_numeric', asset_pos, sheet, tag, text
FROM typed_tags
WHERE is_unreadable AND data_type IN ('float', 'int')

-- The first reason, if any, for which each submission cannot be extracted.
WITH checked AS (
    SELECT accession, length(block) AS block_chars,
           CASE WHEN block IS NULL THEN 'no_asset_block'
                WHEN accession NOT IN (SELECT accession FROM xml_elements) THEN 'malformed_xml'
                WHEN accession NOT IN (SELECT accession FROM asset_records) THEN 'no_assets'
                WHEN accession IN (SELECT accession FROM asset_records
                                   WHERE is_loan AND asset_number IS NULL)
                    THEN 'missing_asset_number'
                WHEN accession IN (SELECT accession FROM asset_records
                                   WHERE is_loan AND property_count IS NULL)
                    THEN 'bad_property_count'
                WHEN accession IN (SELECT accession FROM typed_tags
                                   WHERE is_unreadable AND data_type IN ('float', 'int'))
                    THEN 'bad_numeric' END AS reason
    FROM submissions LEFT JOIN xml_blocks USING (accession)
)
SELECT accession, block_chars, reason IS NULL AS is_valid, reason FROM checked

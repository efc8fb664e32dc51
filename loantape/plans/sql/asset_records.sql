-- Each asset, and whether it is a loan on exactly one property.
WITH described AS (
    SELECT accession, asset_pos,
           last(value ORDER BY place) FILTER (depth = 3 AND tag = 'assetNumber') AS asset_number,
           count(*) FILTER (tag = 'property') AS listed,
           listed > 0 AND bool_or(tag IN (
               'originalLoanAmount', 'originationDate', 'maturityDate',
               'originalInterestRatePercentage', 'interestRateSecuritizationPercentage',
               'NumberProperties', 'NumberPropertiesSecuritization')) AS is_loan,
           first(coalesce(value, '') ORDER BY tag, place DESC)
               FILTER (tag IN ('NumberProperties', 'NumberPropertiesSecuritization')) AS stated
    FROM asset_elements
    WHERE depth <= 3
    GROUP BY accession, asset_pos
)
SELECT accession, asset_pos, asset_number, is_loan,
       CASE WHEN NOT is_loan THEN NULL WHEN stated IS NULL THEN listed
            WHEN regexp_full_match(stated, '[+-]?\d+') THEN try_cast(stated AS BIGINT) END
           AS property_count,
       coalesce(property_count = 1 AND NOT regexp_matches(asset_number, '[.-]'), false) AS is_kept
FROM described

-- The declared tags of each kept loan and its first property, read as the dictionary demands.
WITH kept AS (
    SELECT e.*
    FROM asset_elements e JOIN asset_records USING (accession, asset_pos)
    WHERE is_kept AND sheet IS NOT NULL
    QUALIFY sheet = 'loan' OR parent_place =
        min(place) FILTER (depth = 3 AND tag = 'property') OVER (PARTITION BY accession, asset_pos)
), texts AS (
    SELECT accession, asset_pos, kept.sheet, tag, data_type, last(value ORDER BY place) AS text,
           string_agg(value, ',' ORDER BY place) AS codes,
           regexp_extract(text, '^[^T ]*') AS day_text
    FROM kept JOIN data_dictionary d ON d.sheet = kept.sheet AND d.variable_name = tag
    GROUP BY accession, asset_pos, kept.sheet, tag, data_type
)
SELECT accession, asset_pos, sheet, tag, data_type, text, codes,
       if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          try_cast(text AS DOUBLE), NULL) AS amount,
       if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL) AS whole,
       CASE WHEN text IN ('True', 'true', 'T', '1') THEN true
            WHEN text IN ('False', 'false', 'F', '0') THEN false END AS flag,
       CASE WHEN day_text ~ '\d\d?-\d\d?-\d{4}' THEN try_strptime(day_text, '%m-%d-%Y')
            WHEN day_text ~ '\d{4}-\d\d?-\d\d?' THEN try_strptime(day_text, '%Y-%m-%d')
            WHEN day_text ~ '\d\d?/\d\d?/\d{4}' THEN try_strptime(day_text, '%m/%d/%Y')
            WHEN day_text ~ '\d{8}' THEN try_strptime(day_text, '%Y%m%d') END::DATE AS day,
       text IS NULL OR (data_type = 'float' AND text = 'NaN') AS is_empty,
       NOT is_empty AND CASE data_type
           WHEN 'float' THEN amount IS NULL WHEN 'int' THEN whole IS NULL
           WHEN 'boolean' THEN flag IS NULL WHEN 'datetime' THEN day IS NULL ELSE false END
           AS is_unreadable
FROM texts

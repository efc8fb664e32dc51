-- Every pair of similar properties, by comparing all pairs within a state.
WITH texts AS (
    SELECT DISTINCT ON (property_id) property_id, cik, upper(state_code) AS state,
           regexp_replace(lower(property_name || street_address), '[^\p{L}\p{Nd}]', '', 'g') AS text
    FROM property_reports
    ORDER BY date_filed DESC, report_id DESC
), sets AS MATERIALIZED (
    SELECT *, list_distinct(list_transform(range(1, length(text) - 1), lambda i: text[i:i + 2]))
                  AS grams
    FROM texts
    WHERE length(text) >= 3
)
SELECT a.property_id, b.property_id AS other_property_id,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM sets a JOIN sets b ON a.state = b.state AND a.cik <> b.cik AND a.property_id < b.property_id
WHERE similarity >= 0.6

-- The properties that equal names or addresses in a zip code connect, by transitive closure.
WITH RECURSIVE marks AS MATERIALIZED (
    SELECT DISTINCT property_id, zip_code[1:5] AS zip, field,
           regexp_replace(lower(spelling), '[^\p{L}\p{Nd}]', '', 'g') AS text
    FROM property_reports UNPIVOT (spelling FOR field IN (street_address, property_name))
    WHERE zip <> '' AND text <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.property_id AS member, b.property_id AS neighbor
    FROM marks a JOIN marks b USING (zip, field, text)
), reached(property_id, member) AS (
    SELECT DISTINCT property_id, property_id FROM property_reports
    UNION
    SELECT property_id, neighbor FROM reached JOIN links USING (member)
)
SELECT property_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
       count(DISTINCT cik) AS group_trusts
FROM reached JOIN (SELECT DISTINCT property_id AS member, cik FROM property_reports) USING (member)
GROUP BY property_id

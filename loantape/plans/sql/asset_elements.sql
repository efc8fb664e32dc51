-- The assets and everything in them. Depth 3 holds a loan's tags, and depth 4 a property's.
SELECT accession, place, depth, tag, value,
       (count(*) FILTER (depth = 2 AND tag = 'assets') OVER so_far)::INTEGER AS asset_pos,
       max(if(depth = 3, place, NULL)) OVER so_far AS parent_place,
       CASE WHEN depth = 3 THEN 'loan'
            WHEN depth = 4
             AND last_value(if(depth = 3, tag, NULL) IGNORE NULLS) OVER so_far = 'property'
            THEN 'property' END AS sheet
FROM xml_elements
WINDOW so_far AS (PARTITION BY accession ORDER BY place)
QUALIFY last_value(if(depth = 2, tag, NULL) IGNORE NULLS) OVER so_far = 'assets'

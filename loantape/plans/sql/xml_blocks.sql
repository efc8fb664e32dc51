-- The asset block of each submission that has one.
SELECT accession, '<assetData' || string_split(head, '<assetData')[-1] || '</assetData>' AS block
FROM (SELECT accession, left(body, instr(body, '</assetData>') - 1) AS head
      FROM submissions WHERE contains(body, '</assetData>'))
WHERE contains(head, '<assetData')

-- Each deal's verdict, and the markers in the filing that it rests on.
SELECT cik, company_name, accession,
       CASE WHEN is_cmbs THEN 'cmbs' WHEN available THEN 'not_cmbs' ELSE 'unavailable' END
           AS outcome,
       strlen(body) AS size_bytes,
       if(available, coalesce(array_to_string(list_filter(
           ['<NumberProperties>', '<propertyName>', '<propertyAddress>'],
           lambda marker: contains(body, marker)), ','), ''), NULL) AS markers
FROM (SELECT *, regexp_replace(string_split(file_name, '/')[-1], '\.txt$', '') AS accession
      FROM deal_classification)
LEFT JOIN submissions USING (accession)

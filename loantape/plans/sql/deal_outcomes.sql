-- Each deal's verdict in one word, and its number of entries in the CMBS index.
SELECT cik, company_name, file_name,
       CASE WHEN NOT available THEN 'unavailable' WHEN is_cmbs THEN 'cmbs' ELSE 'not_cmbs' END
           AS outcome,
       (SELECT count(*) FROM cmbs_entries e WHERE e.cik = d.cik) AS entries
FROM deal_classification d

-- The CMBS index without the depositors.
SELECT * FROM cmbs_entries WHERE cik NOT IN (SELECT cik FROM depositor_degree WHERE is_depositor)

-- The totals of the deal classification.
SELECT count(*) AS deals, count(is_cmbs) AS available_deals,
       count(*) FILTER (is_cmbs) AS cmbs_deals, deals - cmbs_deals AS excluded_deals
FROM deal_classification

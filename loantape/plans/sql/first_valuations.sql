-- The first appraisal of each property that earned an income then.
SELECT property_id, if(isfinite(valuation) AND valuation > 0, valuation, NULL) AS valuation
FROM (SELECT DISTINCT ON (property_id) * FROM property_reports ORDER BY date_filed, report_id)
WHERE isfinite(noi) AND noi > 0

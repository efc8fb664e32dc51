-- The measures by which properties are grouped, from each one's last report.
SELECT property_id, ln(square_feet) AS log_size, ln(revenue / square_feet) AS log_rent,
       expenses / revenue AS cost_ratio, occupancy
FROM (SELECT DISTINCT ON (property_id) *
      FROM property_reports ORDER BY date_filed DESC, report_id DESC)
WHERE square_feet > 0 AND isfinite(revenue) AND revenue > 0 AND isfinite(expenses) AND expenses > 0
  AND occupancy BETWEEN 0 AND 1

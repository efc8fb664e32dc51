-- The tenants with at least 0.5% of all tenancies.
SELECT upper(trim(largest_tenant, ' ')) AS tenant, count(DISTINCT property_id) AS properties
FROM property_reports
WHERE tenant <> ''
GROUP BY tenant
QUALIFY properties * 200 >= sum(properties) OVER ()

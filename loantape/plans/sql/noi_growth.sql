-- Each property's yearly income, its growth, and the median growth of its peers.
WITH statements AS (
    SELECT property_id, year(financials_end)::INTEGER AS financial_year, property_type, noi
    FROM clean_properties
    WHERE financials_end IS NOT NULL AND isfinite(noi)
    QUALIFY row_number() OVER (PARTITION BY property_id, financial_year
                               ORDER BY financials_end DESC, date_filed DESC, report_id DESC) = 1
)
SELECT s.*, was.noi AS prior_noi, if(was.noi > 0, s.noi / was.noi, NULL) AS noi_ratio,
       median(noi_ratio) OVER (PARTITION BY s.property_type, s.financial_year) AS peer_ratio
FROM statements s
LEFT JOIN statements was
       ON was.property_id = s.property_id AND was.financial_year = s.financial_year - 1

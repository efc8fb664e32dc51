-- The true number of different buildings by state and year, with subtotals.
SELECT ['state_year', 'state', 'year', 'total'][grouping(state_code, filed_year) + 1] AS grain,
       state_code, filed_year, count(*) AS report_rows, count(DISTINCT building) AS buildings
FROM (SELECT upper(state_code) AS state_code, year(date_filed)::INTEGER AS filed_year,
             [upper(street_address), zip_code[1:5]] AS building
      FROM property_reports
      WHERE street_address IS NOT NULL AND zip_code IS NOT NULL)
GROUP BY CUBE (state_code, filed_year)

-- The reports, loans and trusts that carry each code, by year.
SELECT code_field, trim(piece, ' ') AS code, year(period_end)::INTEGER AS report_year,
       count(DISTINCT report_id) AS reports, count(DISTINCT loan_id) AS loans,
       count(DISTINCT cik) AS trusts
FROM (SELECT *, unnest(string_split(codes, ',')) AS piece
      FROM clean_loans UNPIVOT (codes FOR code_field IN (
          repurchase_codes, liquidation_codes, workout_codes, modification_codes)))
WHERE code <> ''
GROUP BY code_field, code, report_year

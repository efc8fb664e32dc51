-- What the single-property rule keeps and drops, by sender and year.
SELECT sender_cik, year(make_timestamp(epoch_us(accepted_at)))::INTEGER AS accepted_year,
       count(*) AS assets, count(*) FILTER (is_loan) AS loans, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (property_count <> 1) AS dropped_by_count,
       loans - kept - dropped_by_count AS dropped_by_number, kept / loans AS kept_share
FROM asset_records JOIN submission_validation USING (accession) JOIN submissions USING (accession)
WHERE is_valid
GROUP BY sender_cik, accepted_year
HAVING loans > 0

-- Per year of the accession numbers, the texts and those that only the newest quarter calls for.
WITH older_lines AS MATERIALIZED (
    FROM index_lines WHERE source_file[1:6] <> {{newest_quarter}}
), earlier AS (
    WITH index_lines AS (FROM older_lines) SELECT * FROM {{eligible_filings}}
), fresh AS (
    SELECT accession FROM eligible_filings JOIN landed_files USING (file_path) WHERE size_bytes <> 0
    EXCEPT
    SELECT accession FROM earlier JOIN landed_files USING (file_path) WHERE size_bytes <> 0
), parsed AS (
    SELECT accession, reason, count(asset_pos) AS loans
    FROM fresh JOIN submission_validation USING (accession) LEFT JOIN loan_extract USING (accession)
    GROUP BY ALL
)
SELECT coalesce(try_cast(regexp_extract(accession, '^\d+-(\d\d)-', 1) AS INTEGER), -1) AS year,
       count(*) AS filings, sum(strlen(body))::BIGINT AS size_bytes, count(loans) AS parsed_filings,
       count(reason) AS failed_filings, coalesce(sum(loans), 0)::BIGINT AS loan_rows
FROM submissions LEFT JOIN parsed USING (accession)
WHERE body IS NOT NULL
GROUP BY year

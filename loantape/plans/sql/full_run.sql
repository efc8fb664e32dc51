-- Each trust's output totals when the fetched files count as landed.
WITH landed AS MATERIALIZED {{files_after_download}}
SELECT * FROM (WITH landed_files AS (FROM landed) SELECT * FROM {{trust_output_totals}})

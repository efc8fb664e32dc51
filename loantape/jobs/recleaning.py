"""Clean previously extracted reports, whose raw text is unavailable, into per-trust tables."""

from functools import partial

from pyspark.sql import functions as F

from loantape.operators.cleaning import DEFAULT_REPORT_COLUMNS
from loantape.operators.panels import clean_tables
from loantape.session import run_concurrently
from loantape.sources.panel_store import TrustStore
from loantape.sources.scratch import scratch_scope
from loantape.sources.tables import read_table


def write_cleaned_reports(data_dir: str, store: TrustStore) -> None:
    """Apply the quality checks to the report tables in `data_dir` and overwrite the store."""
    spark = store.spark
    # These two tables retain exact duplicates. Hashing the input position gives the sort a
    # tiebreaker, so it can spread them across partitions.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    properties, failures = (
        read_table(spark, data_dir, name).withColumn("place", tiebreaker)
        for name in ("property_reports", "failed_reports")
    )
    loans = read_table(spark, data_dir, "loan_reports").drop("stored_at")
    with scratch_scope(spark), store.writing():
        cleaned = clean_tables(loans, properties, DEFAULT_REPORT_COLUMNS, stored=True)
        run_concurrently(
            spark,
            partial(store.replace, "loan", cleaned["loan"].rows, cleaned["loan"].order),
            partial(
                store.replace,
                "prop",
                cleaned["prop"].rows,
                [*cleaned["prop"].order, "place"],
            ),
            partial(
                store.replace, "failed", failures, ["date_filed", "accession", "place"]
            ),
        )

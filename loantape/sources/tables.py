"""Schemas and readers for the input tables. Schemas are always declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REPORT_KEY_FIELDS = """
    report_id bigint, cik string, trust_name string, prospectus_date date, form_type string,
    date_filed date, accession string, loan_id string, asset_number string
"""

SCHEMAS = {
    # The directory of quarterly index files, one row per line.
    "index_lines": "source_file string, line_no bigint, line_text string",
    # Quarterly index files served by the archive, one row per line.
    "archive_index_lines": "file_url string, line_no bigint, line_text string",
    # Submissions served by the archive, one row per filing. The body is null if unavailable.
    "submissions": "accession string, sender_cik string, accepted_at timestamp, body string",
    # Filings selected upstream, with their texts. They do not appear in any index.
    "portfolio_filings": """
        entry_no bigint, cik string, trust_name string, prospectus_date date, form_type string,
        date_filed date, accession string, body string
    """,
    # Landed raw files, one row per path.
    "landed_files": "file_path string, size_bytes bigint, landed_at timestamp",
    # Column definitions for the loan and property panels.
    "data_dictionary": "sheet string, row_no bigint, variable_name string, data_type string",
    # Typed but uncleaned rows from earlier extractions. Rows sharing a report_id are duplicates.
    "loan_reports": f"""
        {_REPORT_KEY_FIELDS}, period_begin date, period_end date, origination_date date,
        maturity_date date, original_amount double, interest_rate double, interest_only boolean,
        is_modified boolean, scheduled_payment double, prepaid_principal double,
        ending_balance double, realized_loss double, payment_status string, servicer_name string,
        repurchase_codes string, liquidation_codes string, workout_codes string,
        modification_codes string, stored_at timestamp
    """,
    "property_reports": f"""
        {_REPORT_KEY_FIELDS}, property_id string, property_name string, street_address string,
        city string, state_code string, zip_code string, property_type string,
        square_feet bigint, unit_count bigint, year_built bigint, valuation double,
        occupancy double, financials_end date, revenue double, expenses double, noi double,
        largest_tenant string, stored_at timestamp
    """,
    # Filings that those extractions failed to read.
    "failed_reports": """
        accession string, cik string, company_name string, form_type string, date_filed date,
        file_name string, prospectus_date date, reason_failed string
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).drop("id").to(struct_type).limit(0)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in `source_dir`, using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )

"""Extract loans and properties from submissions as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loantape.operators import assets
from loantape.session import run_concurrently
from loantape.sources.batches import AppendTable
from loantape.sources.dictionary import DataDictionary
from loantape.sources.scratch import materialized
from loantape.sources.texts import repartition_texts
from loantape.streaming.runner import StreamHome


class SubmissionIngest:
    """Appends to `loans` and `properties`. A failed submission goes only to `quarantine` instead.

    `receipts` records every ingested submission, including those that produced no rows.
    """

    def __init__(self, home: StreamHome, dictionary: DataDictionary):
        self._home = home
        self._dictionary = dictionary
        extract_schema = assets.extract_schema(dictionary)

        def make_table(name: str, *fields) -> AppendTable:
            schema = StructType([extract_schema["accession"], *fields])
            return AppendTable(home.spark, f"{home.folder}/{name}", schema)

        self.loans = make_table("loans", *extract_schema["loan"].dataType.elementType)
        self.properties = make_table(
            "properties", *extract_schema["property"].dataType.elementType
        )
        self.quarantine = make_table(
            "quarantine", extract_schema["reason"], extract_schema["detail"]
        )
        self.receipts = make_table("receipts")

    def start(self, submissions_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `submissions` rows."""
        return self._home.start(
            submissions_df.select("accession", "body"), self.add_batch
        )

    def add_batch(self, submissions_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch once and append the results to each output table."""
        parsed_df = assets.extract_submissions(
            repartition_texts(submissions_df), self._dictionary
        )
        with materialized(parsed_df, "batch-extracts") as extracts_df:
            dfs_by_table = {
                self.loans: assets.explode_sheet(extracts_df, "loan"),
                self.properties: assets.explode_sheet(extracts_df, "property"),
                self.quarantine: extracts_df.filter(F.isnotnull("reason")),
                self.receipts: extracts_df,
            }
            writes = [
                partial(table.append, df, batch_id)
                for table, df in dfs_by_table.items()
            ]
            run_concurrently(submissions_df.sparkSession, *writes)

    def read(self) -> DataFrame:
        """Return each ingested submission's failure reason, row counts and total original amount."""
        loan_stats_df = (
            self.loans.read()
            .groupBy("accession")
            .agg(
                F.count("*").alias("loan_rows"),
                F.sum("originalLoanAmount").alias("original_amount"),
            )
        )
        property_stats_df = (
            self.properties.read()
            .groupBy("accession")
            .agg(F.count("*").alias("property_rows"))
        )
        return (
            self.receipts.read()
            .join(self.quarantine.read(), "accession", "left")
            .join(loan_stats_df, "accession", "left")
            .join(property_stats_df, "accession", "left")
            .fillna(0, ["loan_rows", "property_rows"])
            .select(
                "accession", "reason", "loan_rows", "property_rows", "original_amount"
            )
        )

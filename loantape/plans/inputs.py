"""Input tables from a data directory and intermediate results shared across queries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape import rules
from loantape.analytics import monthly
from loantape.functions.filings import index_sort_key
from loantape.operators import cleaning, cofiling, deals, eligibility, folding, index
from loantape.session import exact_case
from loantape.sources import filesystem
from loantape.sources.archive import TableArchive
from loantape.sources.dictionary import DataDictionary
from loantape.sources.ordered import add_row_number
from loantape.sources.pack import FilingPack
from loantape.sources.raw_store import PackedFiles
from loantape.sources.scratch import materialize
from loantape.sources.tables import read_table
from loantape.sources.texts import (
    TextSource,
    TextTable,
    short_splits,
    repartition_texts,
)
from loantape.sources.waves import process_waves


@dataclass
class Inputs:
    """Lazily builds query inputs and materializes those reused by multiple downstream steps."""

    spark: SparkSession
    data_dir: str
    pack_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def dictionary(self) -> DataDictionary:
        """The data dictionary that defines the panel schemas."""
        return DataDictionary.from_table(self.table("data_dictionary"))

    @cached_property
    def texts(self) -> TextSource:
        """Submission texts from the pack at `pack_dir` or `<data_dir>/pack`, else the input table."""
        pack = FilingPack(self.spark, self.pack_dir or f"{self.data_dir}/pack")
        return pack if pack.exists() else TextTable(self.table("submissions"))

    @cached_property
    def archive(self) -> TableArchive:
        """A mirror of the filing archive, backed by `texts`."""
        return TableArchive(self.texts)

    @cached_property
    def landed(self) -> PackedFiles:
        """The downloaded files, with their contents read from `texts`."""
        return PackedFiles(self.table("landed_files"), self.texts)

    def submissions(self, *columns: str) -> DataFrame:
        """Return each submission's accession, body and extra `columns`, repartitioned for parsing."""
        return repartition_texts(
            self.table("submissions").select("accession", "body", *columns)
        )

    @cached_property
    def entries(self) -> DataFrame:
        """All index entries."""
        return index.parse_entries(self.table("index_lines"))

    @cached_property
    def deal_entries(self) -> DataFrame:
        """Index entries for asset reports and final prospectuses, a small subset of the index."""
        is_deal_form = F.col("form_type").isin(
            *rules.ASSET_FORMS, rules.PROSPECTUS_FORM
        )
        return materialize(self.entries.filter(is_deal_form), "deal-entries")

    @cached_property
    def asset_entries(self) -> DataFrame:
        """Index entries for asset reports."""
        return self.deal_entries.filter(index.is_asset_entry())

    @cached_property
    def screened_entries(self) -> DataFrame:
        """Asset report entries that pass the vehicle keyword filter."""
        return deals.drop_vehicle_entries(self.asset_entries)

    @cached_property
    def deals(self) -> DataFrame:
        """Filers with their CMBS classification."""
        return materialize(
            deals.classify_deals(self.screened_entries, self.archive), "deals"
        )

    @cached_property
    def cmbs_entries(self) -> DataFrame:
        """CMBS index entries."""
        return materialize(
            deals.cmbs_entries(self.screened_entries, self.deals), "cmbs-entries"
        )

    @cached_property
    def numbered_cmbs_entries(self) -> DataFrame:
        """CMBS index entries with `entry_no`."""
        return add_row_number(
            self.cmbs_entries, ["cik"], [index_sort_key()], "entry_no"
        )

    @cached_property
    def circles(self) -> DataFrame:
        """Groups of CMBS filers that file jointly."""
        return cofiling.filing_circles(self.cmbs_entries)

    @cached_property
    def depositors(self) -> DataFrame:
        """CMBS filers with multiple co-filers."""
        return cofiling.depositors(self.circles)

    @cached_property
    def trust_entries(self) -> DataFrame:
        """CMBS index entries, excluding depositors."""
        return eligibility.drop_depositors(self.cmbs_entries, self.depositors)

    @cached_property
    def completeness(self) -> DataFrame:
        """Download completeness for each trust."""
        landed_files = self.table("landed_files")
        return eligibility.compute_download_completeness(
            self.cmbs_entries, landed_files, self.depositors
        )

    @cached_property
    def eligible_trusts(self) -> DataFrame:
        """Trusts with filings eligible for extraction."""
        prospectus_dates = index.get_prospectus_dates(self.deal_entries)
        return eligibility.eligible_trusts(
            self.cmbs_entries, self.completeness, prospectus_dates
        )

    @cached_property
    def eligible_filings(self) -> DataFrame:
        """Filings eligible for extraction."""
        return eligibility.eligible_filings(self.cmbs_entries, self.eligible_trusts)

    @cached_property
    def numbered_filings(self) -> DataFrame:
        """Eligible filings with `entry_no`."""
        return eligibility.eligible_filings(
            self.numbered_cmbs_entries, self.eligible_trusts
        )

    @cached_property
    def eligible_files(self) -> DataFrame:
        """Eligible filings with their downloaded file sizes."""
        files = self.numbered_filings.join(self.table("landed_files"), "file_path")
        return materialize(files, "eligible-files")

    def parse_eligible(
        self, parse: Callable[[DataFrame, DataDictionary], DataFrame]
    ) -> DataFrame:
        """Apply `parse` to the `accession` and `body` of the eligible filings, in batches."""
        batches = self.texts.waves(self.eligible_files.select("accession").distinct())
        return process_waves(batches, lambda batch: parse(batch, self.dictionary))

    @cached_property
    def asset_records(self) -> DataFrame:
        """Assets from valid eligible filings, plus those from other trusts' `portfolio_filings`."""
        filing_columns = [*folding.FILING_KEY, *folding.FILING_METADATA_COLUMNS]
        files = self.eligible_files.filter(F.col("size_bytes") != 0).select(
            *filing_columns
        )
        with exact_case(), short_splits(self.spark):
            records = files.join(self.parse_eligible(folding.read_assets), "accession")
            if filesystem.exists(
                self.spark, f"{self.data_dir}/portfolio_filings.parquet"
            ):
                filings = repartition_texts(
                    self.table("portfolio_filings").select(*filing_columns, "body")
                )
                portfolio_records = folding.read_assets(filings, self.dictionary)
                records = records.unionByName(
                    portfolio_records.join(self.eligible_trusts, "cik", "left_anti")
                )
            return materialize(records, "asset-records")

    @cached_property
    def folded_loans(self) -> DataFrame:
        """Asset records consolidated into one row per filing and loan."""
        return materialize(
            folding.consolidate_loans(self.asset_records), "folded-loans"
        )

    @cached_property
    def clean_loans(self) -> DataFrame:
        """Stored loan reports that pass the quality checks."""
        return cleaning.clean_loans(self.table("loan_reports").drop("stored_at"))

    @cached_property
    def clean_properties(self) -> DataFrame:
        """Stored property reports that match the cleaned loan reports."""
        properties = self.table("property_reports").drop("stored_at")
        return cleaning.aligned_properties(properties, self.clean_loans)

    @cached_property
    def loan_months(self) -> DataFrame:
        """The monthly panel with loan columns only."""
        return monthly.loan_months(self.clean_loans)

    @cached_property
    def property_months(self) -> DataFrame:
        """The monthly panel with both loan and property columns."""
        return monthly.with_properties(self.loan_months, self.table("property_reports"))

"""Queries that run end-to-end jobs on the input tables and return the jobs' output.

Each takes an optional `out_dir`. Without one it is a trial run that writes to a new scratch
directory, which is kept until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import accession_of
from loantape.jobs import full_run as run
from loantape.jobs.analysis_tables import export_reports
from loantape.jobs.classification import build_cmbs_index
from loantape.jobs.combine import combine_trusts, get_row_positions
from loantape.jobs.download import download_filings
from loantape.jobs.indexes import append_quarter, build_indexes
from loantape.jobs.panels import PanelJob
from loantape.jobs.recleaning import write_cleaned_reports
from loantape.jobs.refresh import refresh_panels
from loantape.jobs.repair import write_repaired_panel
from loantape.jobs.salvage import salvage_filings
from loantape.operators import deals, index, portfolios
from loantape.operators.panels import PANEL_REPORT_COLUMNS, loan_id
from loantape.plans.inputs import Inputs
from loantape.plans.selection import ENTRY_COLUMNS
from loantape.sources.folders import Folder
from loantape.sources.index_store import CMBS_INDEX, COMPANY_INDEX, IndexStore
from loantape.sources.inventory import scan_filings
from loantape.sources.outputs import write_parquet
from loantape.sources.pack import FilingPack
from loantape.sources.panel_store import (
    TABLES,
    CombinedStore,
    TrustStore,
    panel_schemas,
    report_schemas,
)
from loantape.sources.raw_store import RawStore
from loantape.sources.scratch import materialize, scratch_path, scratch_scope

OutDir = str | None


def _resolve_output_root(spark: SparkSession, out_dir: OutDir) -> str:
    return out_dir or scratch_path(spark, "run")


def create_workspace(inputs: Inputs, out_dir: OutDir = None) -> run.Workspace:
    """Create a workspace that treats the files listed in the input tables as already downloaded."""
    spark = inputs.spark
    return run.Workspace.under(
        spark, _resolve_output_root(spark, out_dir), inputs.dictionary, inputs.landed
    )


def _run_prerequisite_jobs(
    inputs: Inputs, lines: DataFrame, root: str
) -> tuple[IndexStore, RawStore]:
    """Run the index and classification jobs, skipping CSV copies that later jobs do not need."""
    spark = inputs.spark
    indexes = IndexStore(spark, f"{root}/indexes", with_csv=False)
    build_indexes(lines, indexes)
    build_cmbs_index(indexes, inputs.archive, indexes)
    return indexes, RawStore(Folder(spark, root), inputs.landed)


def build_panels(
    inputs: Inputs, lines: DataFrame, out_dir: OutDir, *tables: str
) -> PanelJob:
    """Build the per-trust tables from the downloaded filings, without fetching new ones.

    With `out_dir`, all three tables are always built. A trial run builds only those in `tables`.
    """
    root = _resolve_output_root(inputs.spark, out_dir)
    schemas = panel_schemas(inputs.dictionary, TABLES if out_dir else tables)
    store = TrustStore(inputs.spark, f"{root}/trusts", schemas)
    indexes, raw_store = _run_prerequisite_jobs(inputs, lines, root)
    job = PanelJob(raw_store, inputs.dictionary, store, indexes=indexes)
    job.build()
    return job


def _build_and_read_table(
    inputs: Inputs, out_dir: OutDir, table_name: str
) -> DataFrame:
    job = build_panels(
        inputs, inputs.table("index_lines"), out_dir, table_name, "failed"
    )
    return job.store.read(table_name)


def _read_stored_entries(store: IndexStore) -> DataFrame:
    entries = store.read(COMPANY_INDEX, numbered=True)
    return entries.select(
        *ENTRY_COLUMNS, index.is_asset_entry().alias("in_asset_index")
    )


def index_build(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Write the asset and company indexes, and return the company index in its stored order."""
    store = IndexStore(spark, f"{_resolve_output_root(spark, out_dir)}/indexes")
    build_indexes(Inputs(spark, data_dir).table("index_lines"), store)
    return _read_stored_entries(store)


def _append_latest_quarter(lines: DataFrame, store: IndexStore) -> DataFrame:
    quarter = index.get_latest_quarter(lines)
    build_indexes(lines.filter(index.file_quarter() != quarter), store)
    return append_quarter(lines, quarter, store)


def index_quarter_append(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Build the indexes without the latest quarter, append it, and return the new entries."""
    store = IndexStore(spark, f"{_resolve_output_root(spark, out_dir)}/indexes")
    new_entries = _append_latest_quarter(
        Inputs(spark, data_dir).table("index_lines"), store
    )
    return new_entries.select(*index.LINE_KEY, *index.FIELDS, "backfilled")


def index_merge(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Merge the latest quarter into the stored indexes, and return the company index in order."""
    store = IndexStore(spark, f"{_resolve_output_root(spark, out_dir)}/indexes")
    _append_latest_quarter(Inputs(spark, data_dir).table("index_lines"), store)
    return _read_stored_entries(store)


def cmbs_index_build(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Classify the deals in the stored asset index, and return the resulting CMBS index."""
    inputs = Inputs(spark, data_dir)
    index_dir = f"{_resolve_output_root(spark, out_dir)}/indexes"
    source = IndexStore(spark, index_dir, with_csv=False)
    target = IndexStore(spark, index_dir)
    build_indexes(inputs.table("index_lines"), source)
    build_cmbs_index(source, inputs.archive, target)
    return target.read(CMBS_INDEX, numbered=True).select(*ENTRY_COLUMNS, "accession")


def _read_classification_outcomes(store: IndexStore) -> DataFrame:
    """Read the stored classifications, adding `outcome` and the count of CMBS index `entries`."""
    entry_counts = (
        store.read(CMBS_INDEX).groupBy("cik").agg(F.count("*").alias("entries"))
    )
    classifications = store.verdicts().withColumn("outcome", deals.outcome())
    return classifications.join(entry_counts, "cik", "left")


def deal_verdict_refresh(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Classify the deals before and after appending the latest quarter, and return both results."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("index_lines")
    quarter = index.get_latest_quarter(lines)
    store, _ = _run_prerequisite_jobs(
        inputs,
        lines.filter(index.file_quarter() != quarter),
        _resolve_output_root(spark, out_dir),
    )
    old_outcomes = _read_classification_outcomes(store).select(
        "cik", "outcome", "entries"
    )
    old_outcomes = materialize(
        old_outcomes.toDF("cik", "old_outcome", "old_entries"), "old-verdicts"
    )
    append_quarter(lines, quarter, store)
    build_cmbs_index(store, inputs.archive, store, reuse_verdicts=True)
    return (
        _read_classification_outcomes(store)
        .join(old_outcomes, "cik", "left")
        .select(
            *("cik", "company_name", "file_name", "old_outcome", "outcome", "retested"),
            *("old_entries", "entries"),
        )
        .fillna(0)
    )


def filing_download(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Download the pending CMBS filings to the raw folder, and return the status of each."""
    inputs = Inputs(spark, data_dir)
    indexes, raw_store = _run_prerequisite_jobs(
        inputs, inputs.table("index_lines"), _resolve_output_root(spark, out_dir)
    )
    manifest = download_filings(indexes, inputs.archive, raw_store)
    return manifest.select(*ENTRY_COLUMNS, "output_path", "file_url", "success")


def loan_panel_build(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Extract and clean the eligible filings' loans, and return the stored loan table."""
    return _build_and_read_table(Inputs(spark, data_dir), out_dir, "loan")


def property_panel_build(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Extract the properties securing the cleaned loans, and return the stored property table."""
    return _build_and_read_table(Inputs(spark, data_dir), out_dir, "prop")


def failed_filing_log(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Run extraction on the eligible filings, and return the stored table of failed filings."""
    return _build_and_read_table(Inputs(spark, data_dir), out_dir, "failed")


def _build_stale_panel_job(inputs: Inputs, out_dir: OutDir) -> PanelJob:
    """Return a job whose indexes include the latest quarter but whose tables do not."""
    lines = inputs.table("index_lines")
    quarter = index.get_latest_quarter(lines)
    job = build_panels(
        inputs, lines.filter(index.file_quarter() != quarter), out_dir, "loan"
    )
    append_quarter(lines, quarter, job.indexes)
    build_cmbs_index(job.indexes, inputs.archive, job.indexes, reuse_verdicts=True)
    return job


def quarterly_refresh(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Build the loan panel without the latest quarter, merge it in, and return the changes."""
    changes = refresh_panels(
        _build_stale_panel_job(Inputs(spark, data_dir), out_dir)
    ).select(
        *PANEL_REPORT_COLUMNS.key,
        "change_type",
        "old.accessionNumber",
        "new.accessionNumber",
    )
    return changes.toDF(
        "loan_id",
        "period_begin",
        "period_end",
        "change_type",
        "old_accession",
        "new_accession",
    )


def live_trusts(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Count each trust's loan rows in the published file manifest, before and after a refresh."""
    job = _build_stale_panel_job(Inputs(spark, data_dir), out_dir)

    def snapshot_row_counts(col_name: str) -> DataFrame:
        counts = (
            job.store.files("loan")
            .groupBy("cik")
            .agg(F.sum("row_count").alias(col_name))
        )
        return materialize(counts, "listed-rows")

    old_counts = snapshot_row_counts("old_rows")
    refresh_panels(job)
    status = F.when(F.isnull("old_rows"), "added").when(F.isnull("new_rows"), "dropped")
    joined = old_counts.join(snapshot_row_counts("new_rows"), "cik", "full")
    return joined.withColumn("status", status.otherwise("stays")).fillna(0)


def analysis_tables_build(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Build the analysis tables from raw submissions, and return their monthly panel."""
    inputs = Inputs(spark, data_dir)
    root = _resolve_output_root(spark, out_dir)
    job = build_panels(inputs, inputs.table("index_lines"), root)
    export_reports(job.store, f"{root}/reports")
    return Inputs(spark, f"{root}/reports").property_months


def failed_filing_salvage(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Recover valid loans from the failed filings, and return the outcome of each fragment."""
    inputs = Inputs(spark, data_dir)
    root = _resolve_output_root(spark, out_dir)
    job = build_panels(inputs, inputs.table("index_lines"), root)
    loan_fields = (
        *PANEL_REPORT_COLUMNS.period,
        PANEL_REPORT_COLUMNS.amount,
        "endingBalanceAmount",
        "paymentStatusCode",
    )
    return salvage_filings(job, f"{root}/salvaged").select(
        *("cik", "entry_no", "accession", "fragment_pos", "outcome"),
        loan_id("cik", "loan.assetNumber").alias("loanID"),
        *(f"loan.{name}" for name in loan_fields),
        *("property.propertyName", "property.valuationAmount"),
    )


def panel_repair(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Fill gaps in the monthly panel, replace invalid values, and log every change."""
    monthly_panel = Inputs(spark, data_dir).property_months
    return write_repaired_panel(
        monthly_panel, f"{_resolve_output_root(spark, out_dir)}/repaired"
    )


def pool_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Aggregate each trust's pool across both panels, and log why any report is in neither."""
    inputs = Inputs(spark, data_dir)
    pools_dir = f"{_resolve_output_root(spark, out_dir)}/pools"
    with scratch_scope(spark):
        reports = portfolios.classify_reports(inputs.asset_records, inputs.folded_loans)
        reports = materialize(reports, "classified-reports")
        excluded_reports = reports.filter(
            ~F.col("report_class").isin(*portfolios.PANEL_CLASSES)
        )
        write_parquet(
            excluded_reports.withColumnRenamed("report_class", "reason"),
            f"{pools_dir}/unplaced_reports.parquet",
        )
        return write_parquet(
            portfolios.pool_totals(reports), f"{pools_dir}/pool_totals.parquet"
        )


def panel_combine(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Write cleaned reports per trust, combine them, and return the position of each output row."""
    root = _resolve_output_root(spark, out_dir)
    schemas = report_schemas()
    trust_store = TrustStore(spark, f"{root}/trusts", schemas)
    combined_store = CombinedStore(spark, f"{root}/combined", schemas)
    write_cleaned_reports(data_dir, trust_store)
    combine_trusts(trust_store, combined_store)
    return get_row_positions(combined_store).select(
        "table_name", "cik", "row_no", "date_filed", "accession", "loan_id", "report_id"
    )


def full_run(spark: SparkSession, data_dir: str, out_dir: OutDir = None) -> DataFrame:
    """Run all five jobs, and summarize the combined tables for each eligible trust."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace(inputs, out_dir)
    run.run_all(inputs.table("index_lines"), inputs.archive, workspace)
    return run.summarize_run(workspace)


def _pack_submissions(
    spark: SparkSession, data_dir: str, out_dir: OutDir
) -> tuple[Inputs, FilingPack]:
    """Pack the submissions, and return the pack along with inputs that read their text from it."""
    inputs = Inputs(
        spark, data_dir, pack_dir=f"{_resolve_output_root(spark, out_dir)}/pack"
    )
    pack = FilingPack(spark, inputs.pack_dir)
    pack.add_table(inputs.table("submissions"), inputs.table("landed_files"))
    return inputs, pack


def packed_deal_markers(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Classify the deals using a pack's marker flags, and list the markers matched for each."""
    inputs, pack = _pack_submissions(spark, data_dir, out_dir)
    classifications = inputs.deals.withColumn("accession", accession_of("file_name"))
    return classifications.join(
        pack.contents(rules.CMBS_MARKERS), "accession", "left"
    ).select(
        *(
            "cik",
            "company_name",
            "accession",
            deals.outcome().alias("outcome"),
            "size_bytes",
        ),
        F.array_join("markers", ",").alias("markers"),
    )


def packed_download(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Copy the pending filings from a pack, and return the size and checksum of each new file."""
    inputs, _ = _pack_submissions(spark, data_dir, out_dir)
    indexes, raw_store = _run_prerequisite_jobs(
        inputs, inputs.table("index_lines"), _resolve_output_root(spark, out_dir)
    )
    download_filings(indexes, inputs.archive, raw_store)
    checksum = F.sha2("text", 256).alias("text_sha256")
    return scan_filings(raw_store.folder).select(
        "cik", "accession", "size_bytes", checksum
    )


def packed_refresh(
    spark: SparkSession, data_dir: str, out_dir: OutDir = None
) -> DataFrame:
    """Load the latest quarter from a pack, and summarize the newly parsed filings by pack year."""
    inputs, pack = _pack_submissions(spark, data_dir, out_dir)
    job = _build_stale_panel_job(inputs, out_dir)
    old_extracts = job.records.extracts()
    refresh_panels(job)
    new_extracts = job.records.extracts().join(
        old_extracts.select("accession"), "accession", "left_anti"
    )
    loan_count = F.coalesce(F.array_size("loan"), F.lit(0)).alias("loans")
    return (
        pack.contents()
        .join(
            new_extracts.select("accession", "reason", loan_count), "accession", "left"
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("filings"),
            F.sum("size_bytes").alias("size_bytes"),
            F.count("loans").alias("parsed_filings"),
            F.count("reason").alias("failed_filings"),
            F.coalesce(F.sum("loans"), F.lit(0)).alias("loan_rows"),
        )
    )

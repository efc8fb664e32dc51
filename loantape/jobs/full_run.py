"""Orchestration of the five-job pipeline and its incremental quarterly update."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loantape.jobs.classification import build_cmbs_index
from loantape.jobs.combine import combine_trusts
from loantape.jobs.download import download_filings
from loantape.jobs.indexes import append_quarter, build_indexes
from loantape.jobs.journal import Journal
from loantape.jobs.panels import PanelJob
from loantape.jobs.refresh import refresh_panels
from loantape.operators import panels
from loantape.sources.archive import Archive
from loantape.sources.dictionary import DataDictionary
from loantape.sources.extract_store import fingerprint
from loantape.sources.folders import Folder
from loantape.sources.index_store import IndexStore
from loantape.sources.outputs import PartialOutputError
from loantape.sources.panel_store import CombinedStore, TrustStore, panel_schemas
from loantape.sources.raw_store import PackedFiles, RawStore


@dataclass(frozen=True)
class Workspace:
    """Stores and settings shared by the pipeline's jobs."""

    dictionary: DataDictionary
    indexes: IndexStore
    raw: RawStore
    trusts: TrustStore
    combined: CombinedStore
    runs_folder: str
    waves: int = 1

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        dictionary: DataDictionary,
        packed_files: PackedFiles | None = None,
        waves: int = 1,
    ) -> "Workspace":
        """Create a workspace with `indexes`, `raw`, `trusts`, `combined` and `runs` under `root`."""
        schemas = panel_schemas(dictionary)
        return cls(
            dictionary,
            IndexStore(spark, f"{root}/indexes"),
            RawStore(Folder(spark, root), packed_files),
            TrustStore(spark, f"{root}/trusts", schemas),
            CombinedStore(spark, f"{root}/combined", schemas),
            f"{root}/runs",
            waves,
        )

    @property
    def panel_job(self) -> PanelJob:
        """The job that builds the per-trust tables."""
        return PanelJob(
            self.raw, self.dictionary, self.trusts, self.waves, indexes=self.indexes
        )


def run_all(
    lines_df: DataFrame, archive: Archive, workspace: Workspace, resume: bool = True
) -> None:
    """Run the pipeline from index lines to combined tables, each job reading the previous output.

    Rerunning after an interruption skips the completed steps, unless `resume` is false or the
    data dictionary has changed. Rerunning after a completed run rebuilds everything but does not
    download any file again.
    """
    indexes = workspace.indexes
    panel_job = workspace.panel_job
    settings = f"{fingerprint(*workspace.trusts.schemas.values())} {workspace.waves}"
    journal = Journal.open(
        lines_df.sparkSession, workspace.runs_folder, settings, resume
    )
    journal.step("indexes", lambda: build_indexes(lines_df, indexes))
    journal.step("classification", lambda: build_cmbs_index(indexes, archive, indexes))
    journal.step("download", lambda: download_filings(indexes, archive, workspace.raw))
    journal.step("panels", lambda: panel_job.build(journal.step))
    journal.step(
        "combination", lambda: combine_trusts(workspace.trusts, workspace.combined)
    )
    journal.mark("finished")


def add_quarter(
    lines_df: DataFrame, quarter: str, archive: Archive, workspace: Workspace
) -> DataFrame:
    """Incrementally add a quarter to a completed run and return the changes to the loan table.

    Tables left partially written by an interrupted update are rebuilt without downloading or
    parsing any filing again. In that case, the changes are in the interrupted update's
    `loan_changes` table.
    """
    indexes = workspace.indexes
    panel_job = workspace.panel_job
    try:
        append_quarter(lines_df, quarter, indexes)
    except PartialOutputError:
        build_indexes(lines_df, indexes)
    build_cmbs_index(indexes, archive, indexes, reuse_verdicts=True)
    download_filings(indexes, archive, workspace.raw)
    try:
        changes_df = refresh_panels(panel_job)
    except PartialOutputError:
        panel_job.build(keep_extracts=True)
        changes_df = refresh_panels(panel_job)
    combine_trusts(workspace.trusts, workspace.combined)
    return changes_df


def summarize_run(workspace: Workspace) -> DataFrame:
    """Summarize the latest run's combined tables for each eligible trust."""
    loans_df, properties_df, failures_df = map(
        workspace.combined.read, ("loan", "prop", "failed")
    )
    return panels.run_summary(
        workspace.panel_job.records.filings(), loans_df, properties_df, failures_df
    )

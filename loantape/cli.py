"""Run the jobs that turn securitization filings into loan and property time series."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from loantape import rules
from loantape.jobs import full_run
from loantape.jobs.analysis_tables import export_reports
from loantape.jobs.classification import build_cmbs_index
from loantape.jobs.combine import combine_trusts
from loantape.jobs.download import download_filings
from loantape.jobs.indexes import build_indexes, download_index_files, update_indexes
from loantape.jobs.migration import migrate_panels
from loantape.jobs.panels import PanelJob, PanelTables
from loantape.jobs.recleaning import write_cleaned_reports
from loantape.jobs.repair import write_repaired_panel
from loantape.jobs.salvage import salvage_filings
from loantape.operators.downloads import fetch_summary
from loantape.operators.index import InvalidIndexFile
from loantape.plans import runs
from loantape.plans.inputs import Inputs
from loantape.plans.registry import discover_queries
from loantape.session import session_builder
from loantape.sources.archive import Archive, LineArchive, WebArchive
from loantape.sources.dictionary import DataDictionary
from loantape.sources.folders import Folder
from loantape.sources.index_files import read_index_lines
from loantape.sources.index_store import IndexStore
from loantape.sources.inventory import list_raw_files
from loantape.sources.outputs import IncompleteOutput, write_parquet
from loantape.sources.pack import FilingPack
from loantape.sources.panel_store import (
    CombinedStore,
    TrustStore,
    panel_schemas,
    report_schemas,
)
from loantape.sources.raw_store import PackedFiles, RawStore
from loantape.sources.tables import read_table, stream_table
from loantape.streaming.alerts import DefaultAlerts
from loantape.streaming.ingest import SubmissionIngest
from loantape.streaming.intake import IntakeCounts
from loantape.streaming.pairing import ReportStreamJoin
from loantape.streaming.panel import LivePanel, SubmissionPanel
from loantape.streaming.readiness import TrustReadiness
from loantape.streaming.runner import StreamHome

log = logging.getLogger("loantape")


def _create_web_archive(args: Namespace) -> WebArchive:
    if not args.user_agent:
        raise SystemExit(
            "A web archive needs --user-agent, which tells it who is asking."
        )
    return WebArchive(args.archive_url, args.user_agent, args.requests_per_second)


def _create_archive(spark: SparkSession, args: Namespace) -> Archive:
    if args.archive_url:
        return _create_web_archive(args)
    if args.tables:
        return Inputs(spark, args.tables).archive
    raise SystemExit("Name the archive with --archive-url or --tables.")


def _load_packed_files(spark: SparkSession, args: Namespace) -> PackedFiles | None:
    if args.pack:
        return PackedFiles.from_pack(spark, args.pack)
    return (
        PackedFiles.from_tables(spark, args.landed_tables)
        if args.landed_tables
        else None
    )


def _create_raw_store(spark: SparkSession, args: Namespace) -> RawStore:
    return RawStore(Folder(spark, args.raw_root), _load_packed_files(spark, args))


def _create_workspace(spark: SparkSession, args: Namespace) -> full_run.Workspace:
    dictionary = DataDictionary.read(spark, args.dictionary)
    return full_run.Workspace.under(
        spark, args.out, dictionary, _load_packed_files(spark, args), args.waves
    )


def _fetch_index(spark: SparkSession, args: Namespace) -> None:
    """Download the index files of the completed quarters that a folder lacks."""
    folder = Folder(spark, args.index_files)
    results_df = download_index_files(
        _create_web_archive(args), folder, args.as_of, args.start
    )
    log.info("Index downloads: %s", fetch_summary(results_df).first().asDict())


def _index(spark: SparkSession, args: Namespace) -> None:
    """Job 1: build the asset index and the company index from quarterly index files."""
    build_indexes(
        read_index_lines(spark, args.index_files), IndexStore(spark, args.out)
    )


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Download the missing index files, build both indexes, and report on every file."""
    if args.tables:
        archive = LineArchive(read_table(spark, args.tables, "archive_index_lines"))
    else:
        archive = _create_archive(spark, args)
    folder = Folder(spark, args.index_files)
    store = IndexStore(spark, args.out)
    update_indexes(archive, folder, store, args.as_of, args.start)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Job 2: build the index of commercial mortgage deals from the asset index."""
    source = IndexStore(spark, args.indexes)
    target = IndexStore(spark, args.out)
    build_cmbs_index(
        source, _create_archive(spark, args), target, reuse_verdicts=args.reuse_verdicts
    )


def _download(spark: SparkSession, args: Namespace) -> None:
    """Job 3: fetch the CMBS filings that have not landed."""
    download_filings(
        IndexStore(spark, args.indexes),
        _create_archive(spark, args),
        _create_raw_store(spark, args),
    )


def _panels(spark: SparkSession, args: Namespace) -> None:
    """Job 4: extract and clean the eligible filings into one folder per trust."""
    dictionary = DataDictionary.read(spark, args.dictionary)
    store = TrustStore(spark, args.out, panel_schemas(dictionary))
    indexes = IndexStore(spark, args.indexes)
    job = PanelJob(
        _create_raw_store(spark, args), dictionary, store, args.waves, indexes=indexes
    )
    job.build(keep_extracts=args.keep_extracts)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Bring the per-trust tables up to an edited data dictionary."""
    panel_tables = PanelTables.open(
        _create_raw_store(spark, args), args.trusts, args.waves
    )
    migrate_panels(panel_tables, DataDictionary.read(spark, args.dictionary))


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Write second panels that also hold the sound loans of the failed filings."""
    outcomes_df = salvage_filings(
        PanelTables.open(_create_raw_store(spark, args), args.trusts), args.out
    )
    log.info(
        "Fragments by outcome: %s",
        dict(outcomes_df.groupBy("outcome").count().collect()),
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a monthly panel without gaps or impossible values, and a log of every change."""
    write_repaired_panel(Inputs(spark, args.data_dir).property_months, args.out)


def _combine(spark: SparkSession, args: Namespace) -> None:
    """Job 5: combine the trust folders into one loan, one property and one failure table."""
    trust_store = TrustStore.open(spark, args.trusts)
    combine_trusts(trust_store, CombinedStore(spark, args.out, trust_store.schemas))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the trust folders as the report tables on which the analyses and models run."""
    export_reports(TrustStore.open(spark, args.trusts), args.out)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run all five jobs, or go on with a run that was stopped."""
    lines_df = read_index_lines(spark, args.index_files)
    full_run.run_all(
        lines_df,
        _create_archive(spark, args),
        _create_workspace(spark, args),
        resume=not args.fresh,
    )


def _add_quarter(spark: SparkSession, args: Namespace) -> None:
    """Bring a finished run up to date with one more quarter, and log the loans that changed."""
    lines_df = read_index_lines(spark, args.index_files)
    workspace = _create_workspace(spark, args)
    changes_df = full_run.add_quarter(
        lines_df, args.quarter, _create_archive(spark, args), workspace
    )
    # There are only three change types, so take(3) returns every group.
    log.info(
        "Loan rows changed: %s", dict(changes_df.groupBy("change_type").count().take(3))
    )


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List all raw files with their sizes, as the table <out>/landed_files.parquet."""
    write_parquet(
        list_raw_files(Folder(spark, args.raw_root)), f"{args.out}/landed_files.parquet"
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Add the new raw files to a pack, from which any set of filings can be read cheaply."""
    FilingPack(spark, args.out).add_files(Folder(spark, args.raw_root))


def _pack_tables(spark: SparkSession, args: Namespace) -> None:
    """Add the new rows of the submissions and landed_files tables to a pack."""
    tables = (
        read_table(spark, args.data_dir, name)
        for name in ("submissions", "landed_files")
    )
    FilingPack(spark, args.out).add_table(*tables)


def _reclean(spark: SparkSession, args: Namespace) -> None:
    """Clean the stored reports of earlier extractions into one folder per trust."""
    write_cleaned_reports(args.data_dir, TrustStore(spark, args.out, report_schemas()))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the input tables, and write its result as <out>/<name>.parquet."""
    query = discover_queries()[args.query]
    # Queries that run entire jobs also take the output folder, to persist the jobs' tables.
    folders = (
        [args.data_dir, args.out]
        if query.__module__ == runs.__name__
        else [args.data_dir]
    )
    write_parquet(query(spark, *folders), f"{args.out}/{args.query}.parquet")


def _readiness(home: StreamHome, inputs: Inputs) -> TrustReadiness:
    job = TrustReadiness(home)
    job.expect(inputs.trust_entries)
    return job


def _submission_panel(home: StreamHome, inputs: Inputs) -> SubmissionPanel:
    job = SubmissionPanel(home, inputs.dictionary)
    if not job.is_settled():
        job.settle(inputs.eligible_files)
    return job


# Maps each streaming job name to its factory and its source tables.
_STREAMING_JOBS = {
    "ingest": (
        lambda home, inputs: SubmissionIngest(home, inputs.dictionary),
        ["submissions"],
    ),
    "ingest-panel": (_submission_panel, ["submissions"]),
    "readiness": (_readiness, ["landed_files"]),
    "panel": (lambda home, _: LivePanel(home), ["loan_reports"]),
    "intake": (lambda home, _: IntakeCounts(home), ["loan_reports"]),
    "alerts": (lambda home, _: DefaultAlerts(home), ["loan_reports"]),
    "pairing": (
        lambda home, _: ReportStreamJoin(home),
        ["loan_reports", "property_reports"],
    ),
}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in <inbox>/<table>."""
    create_job, source_tables = _STREAMING_JOBS[args.job]
    workspace = StreamHome(spark, args.out, args.every, fold_every=args.fold_every)
    job = create_job(workspace, Inputs(spark, args.data_dir))
    streams = (
        stream_table(spark, f"{args.inbox}/{t}", t, args.files_per_batch)
        for t in source_tables
    )
    job.start(*streams).awaitTermination()


_ARGUMENTS = {
    "index_files": {"help": "folder of quarterly index files, named *form.idx"},
    "indexes": {"help": "folder of the stored indexes"},
    "raw_root": {"help": "folder under which filings land, as raw/<cik>/<file>"},
    "dictionary": {"help": "the data dictionary, as Parquet or CSV"},
    "trusts": {"help": "folder of the per-trust tables"},
    "data_dir": {"help": "folder of the input tables"},
    "inbox": {"help": "folder with one subfolder of arriving files per table"},
    "out": {"help": "folder for the output"},
    "quarter": {"help": "the quarter to add, such as 2025Q4"},
    "archive_url": {"help": "address of the web archive"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "--archive-url": {"help": "address of the web archive"},
    "--user-agent": {"help": "your name and contact, as the web archive asks for them"},
    "--requests-per-second": {
        "type": float,
        "default": 10,
        "help": "limit for the whole cluster",
    },
    "--tables": {
        "help": "folder whose tables, or whose pack, stand in for the web archive"
    },
    "--pack": {"help": "output of the pack command, whose files count as landed"},
    "--landed-tables": {
        "help": "folder whose landed_files and submissions count as landed"
    },
    "--start": {
        "type": date.fromisoformat,
        "default": rules.REPORTING_START,
        "help": "first day",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--waves": {
        "type": int,
        "default": 1,
        "help": "commit the trusts in this many groups",
    },
    "--keep-extracts": {
        "action": "store_true",
        "help": "parse only filings not parsed before",
    },
    "--fresh": {
        "action": "store_true",
        "help": "start over even if the last run was stopped",
    },
    "--every": {"help": "keep running, at an interval such as '5 minutes'"},
    "--reuse-verdicts": {
        "action": "store_true",
        "help": "ask only about new or changed deals",
    },
    "--fold-every": {
        "type": int,
        "help": "compact the job's tables after this many batches",
    },
    "--files-per-batch": {"type": int, "default": 1000},
}

_WEB_OPTIONS = ("--user-agent", "--requests-per-second")
_ARCHIVE_OPTIONS = ("--archive-url", *_WEB_OPTIONS, "--tables")
_PACK_OPTIONS = ("--pack", "--landed-tables")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "fetch-index": (
        _fetch_index,
        ("archive_url", "index_files", *_WEB_OPTIONS, "--start", "--as-of"),
    ),
    "index": (_index, ("index_files", "out")),
    "update-index": (
        _update_index,
        ("index_files", "out", *_ARCHIVE_OPTIONS, "--start", "--as-of"),
    ),
    "classify": (_classify, ("indexes", "out", *_ARCHIVE_OPTIONS, "--reuse-verdicts")),
    "download": (_download, ("indexes", "raw_root", *_ARCHIVE_OPTIONS, *_PACK_OPTIONS)),
    "panels": (
        _panels,
        (
            "indexes",
            "raw_root",
            "dictionary",
            "out",
            *_PACK_OPTIONS,
            "--waves",
            "--keep-extracts",
        ),
    ),
    "combine": (_combine, ("trusts", "out")),
    "export": (_export, ("trusts", "out")),
    "run": (
        _run,
        (
            "index_files",
            "dictionary",
            "out",
            *_ARCHIVE_OPTIONS,
            *_PACK_OPTIONS,
            "--waves",
            "--fresh",
        ),
    ),
    "add-quarter": (
        _add_quarter,
        (
            "quarter",
            "index_files",
            "dictionary",
            "out",
            *_ARCHIVE_OPTIONS,
            *_PACK_OPTIONS,
        ),
    ),
    "migrate": (
        _migrate,
        ("trusts", "raw_root", "dictionary", *_PACK_OPTIONS, "--waves"),
    ),
    "salvage": (_salvage, ("trusts", "raw_root", "out", *_PACK_OPTIONS)),
    "repair": (_repair, ("data_dir", "out")),
    "inventory": (_inventory, ("raw_root", "out")),
    "pack": (_pack, ("raw_root", "out")),
    "pack-tables": (_pack_tables, ("data_dir", "out")),
    "reclean": (_reclean, ("data_dir", "out")),
    "query": (_query, ("query", "data_dir", "out")),
    "stream": (
        _stream,
        (
            "job",
            "data_dir",
            "inbox",
            "out",
            "--every",
            "--files-per-batch",
            "--fold-every",
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="loantape", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, waves=1)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(session_builder(f"loantape {args.command}").getOrCreate(), args)
    except (InvalidIndexFile, IncompleteOutput, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0

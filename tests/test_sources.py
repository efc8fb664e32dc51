"""Tests for file-based sources and sinks. All file contents are synthetic."""

import csv
from datetime import date
from io import BytesIO
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from loantape.jobs.indexes import append_quarter, build_indexes, download_index_files
from loantape.operators import index
from loantape.session import temporary_settings, run_concurrently
from loantape.sources import file_tasks, index_store, scratch
from loantape.sources.archive import WebArchive
from loantape.sources.batches import AppendTable
from loantape.sources.folders import Folder
from loantape.sources.index_files import read_index_lines
from loantape.sources.index_store import IndexStore
from loantape.sources.inventory import scan_filings
from tests.builders import INDEX_HEADER, entry, make_df, index_rows, write_files
from tests.support import collect_sorted


def test_index_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "big form+1.idx": [f"é {n}\r" for n in range(5000)],
        "small.idx": ["a", "", "b\rc"],
    }
    write_files(
        tmp_path, {name: "\n".join(lines) + "\n" for name, lines in files.items()}
    )
    write_files(tmp_path, {"empty.idx": "", "_SUCCESS": ""})
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = read_index_lines(spark, str(tmp_path), ".idx")
    assert collect_sorted(lines) == sorted(index_rows(files | {"empty.idx": [""]}))


def test_csv_index_preserves_order_leading_zeros_quotes_and_unicode(spark, tmp_path):
    name = 'The "Ünï", \\ 東京 Trust'
    lines = [
        entry(7, "b", ""),
        entry(7, "a", "2021-02-01", name=name),
        entry(3, "c", "2021-03-01"),
    ]
    rows = index_rows({"2021Q1_form.idx": INDEX_HEADER + lines})
    build_indexes(make_df(spark, "index_lines", rows), IndexStore(spark, str(tmp_path)))
    entries = []
    for part in sorted(tmp_path.glob("asset_index.csv/part-*")):
        header, *records = csv.reader(part.read_text(encoding="utf-8").splitlines())
        assert header == ["Form Type", "Company Name", "CIK", "Date Filed", "File Name"]
        entries += [record[1:4] for record in records]
    assert entries == [
        ["Elm Trust", "0000000003", "2021-03-01"],
        [name, "0000000007", "2021-02-01"],
        ["Elm Trust", "0000000007", ""],
    ]


def test_appending_late_quarter_matches_full_rebuild_and_sorts_only_new_entries(
    spark, tmp_path, monkeypatch
):
    def make_quarter_lines(month):
        filing_dates = ["", f"2021-0{month}-01", "2021-01-01"]
        return INDEX_HEADER + [
            entry(n % 5, f"{month}-{n}", filing_dates[n % 3]) for n in range(30)
        ]

    def read_records(folder):
        parts = sorted(tmp_path.glob(f"{folder}/*.csv/part-*"))
        return [line for part in parts for line in part.read_text().splitlines()[1:]]

    files = {f"2021Q{n}_form.idx": make_quarter_lines(3 * n) for n in (1, 2, 3)}
    lines = make_df(spark, "index_lines", index_rows(files))
    full_store, merged_store = (
        IndexStore(spark, str(tmp_path / name)) for name in ("whole", "merged")
    )
    build_indexes(lines, full_store)
    build_indexes(lines.filter("source_file != '2021Q2_form.idx'"), merged_store)
    original_sort, counts = index_store._sorted, []
    monkeypatch.setattr(
        index_store,
        "_sorted",
        lambda df: counts.append(df.count()) or original_sort(df),
    )
    append_quarter(lines, "2021Q2", merged_store)
    assert read_records("merged") == read_records("whole") and (
        len(read_records("whole")),
        counts,
    ) == (180, [30])


def test_calendar_ends_with_last_completed_quarter(spark):
    start = date(2016, 11, 23)
    quarters = collect_sorted(
        index.build_quarter_calendar(spark, start, date(2026, 4, 8))
    )
    assert len(quarters) == 38
    assert (quarters[0], quarters[-1]) == (
        (2016, 4, date(2016, 10, 1)),
        (2026, 1, date(2026, 1, 1)),
    )
    for as_of in (date(2016, 12, 31), date(2015, 1, 1)):
        assert index.build_quarter_calendar(spark, start, as_of).isEmpty()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_listing_includes_nested_and_empty_files_on_any_filesystem(
    tmp_path, monkeypatch, is_mounted
):
    write_files(tmp_path, {"bucket/raw/a/deep/x.txt": "xx", "bucket/raw/empty.txt": ""})
    if not is_mounted:
        remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
        monkeypatch.setattr(file_tasks, "_open", lambda uri: (remote_fs, "bucket"))
    root_folders = [
        pa.record_batch({"path": ["raw", "absent"], "is_folder": [True, True]})
    ]
    (batch,) = file_tasks.list_folders(
        (tmp_path / "bucket").as_uri(), True, root_folders
    )
    listing = batch.filter(~pc.field("is_folder")).drop_columns("is_folder")
    listing = [listing.rename_columns({"path": "file_path"})]
    (files,) = file_tasks.measure_files((tmp_path / "bucket").as_uri(), listing)
    assert dict(zip(*files.to_pydict().values())) == {
        "raw/a/deep/x.txt": 2,
        "raw/empty.txt": 0,
    }


def test_file_size_lookups_for_large_subfolder_are_spread_across_all_tasks(
    spark, tmp_path
):
    write_files(
        tmp_path, {f"raw/depositor/{number}.txt": "x" for number in range(2000)}
    )
    files = (
        Folder(spark, str(tmp_path))
        .listing("raw")
        .withColumn("task", F.spark_partition_id())
    )
    bytes_per_task = [
        total for _, total in files.groupBy("task").sum("size_bytes").collect()
    ]
    assert (
        sum(bytes_per_task) == 2000
        and len(bytes_per_task) == spark.sparkContext.defaultParallelism
    )


def test_parse_entries_supports_custom_field_offsets(spark):
    rows = index_rows({"form.idx": [*INDEX_HEADER, "10-K Elm 7 2021-01-02 a/b.txt"]})
    entries = index.parse_entries(
        make_df(spark, "index_lines", rows), starts=(0, 5, 9, 11, 22)
    )
    assert entries.first()[2:] == (
        "10-K",
        "Elm",
        "0000000007",
        date(2021, 1, 2),
        "a/b.txt",
        "b",
    )


def test_folder_write_is_atomic_skips_existing_files_and_rejects_invalid_paths(
    spark, tmp_path
):
    root = tmp_path / "with space"
    write_files(root, {"raw/old.txt": "kept"})
    paths = [
        "raw/a/new.txt.gz",
        "raw/old.txt",
        "raw/../../escape.txt",
        "raw/old.txt/below",
        "raw/",
    ]
    files = make_df(
        spark, "file_path string, body string", [(path, "é\r\n") for path in paths]
    )
    errors = dict(Folder(spark, str(root)).write(files).collect())
    assert [bool(errors[path]) for path in paths] == [False, False, True, True, True]
    contents = {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert contents == {"new.txt.gz": "é\r\n".encode(), "old.txt": b"kept"}


@pytest.mark.parametrize(("faults", "stored"), [(2, True), (3, False)])
def test_failed_write_is_retried_before_reporting_error(
    tmp_path, monkeypatch, faults, stored
):
    class FlakyFileSystem(LocalFileSystem):
        failures = [OSError("no space")] * faults

        def move(self, source, target):
            if self.failures:
                raise self.failures.pop()
            super().move(source, target)

    monkeypatch.setattr(
        file_tasks, "_open", lambda uri: (FlakyFileSystem(), str(tmp_path))
    )
    files = [pa.record_batch({"file_path": ["a.txt"], "content": [b"text"]})]
    (result,) = file_tasks.write_files("anywhere", files)
    assert result["storage_error"].to_pylist() == [
        None if stored else "OSError('no space')"
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a.txt"] * stored


def test_scan_filings_reads_whole_files_and_skips_invalid_paths_and_empty_files(
    spark, tmp_path
):
    text = "\ufeffé\r\n🏢\r"
    invalid_files = dict.fromkeys(
        ["raw/1/a.txt", "raw/0000000001/a.TXT", "raw/a.txt"], "stray"
    )
    write_files(
        tmp_path,
        {"raw/0000000001/a.txt": text, "raw/0000000001/b.txt": "", **invalid_files},
    )
    filings = scan_filings(Folder(spark, str(tmp_path)))
    assert collect_sorted(filings, "cik", "accession", "text") == [
        ("0000000001", "a", text)
    ]


def test_task_files_from_interrupted_append_are_not_committed_later(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    spark.range(1, 2).write.parquet(
        str(tmp_path / "batch_1/_temporary/0/task_0_m_000000")
    )
    assert collect_sorted(table.read()) == [(0,)]
    table.append(spark.range(1, 3))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_missing_index_files_are_downloaded_from_archive(spark, tmp_path):
    write_files(
        tmp_path,
        {f"site/full-index/2021/QTR{n}/form.idx": f"served {n}" for n in (1, 2)},
    )
    write_files(tmp_path, {"index/2021Q1_form.idx": "present"})
    archive = WebArchive(
        (tmp_path / "site").as_uri(), "tests", requests_per_second=1000
    )
    folder = Folder(spark, str(tmp_path / "index"))
    results = download_index_files(
        archive, folder, date(2021, 10, 1), start=date(2021, 1, 1)
    )
    assert collect_sorted(results, "quarter_no", "success") == [(2, True), (3, False)]
    contents = [path.read_text() for path in sorted(tmp_path.glob("index/*"))]
    assert contents == ["present", "served 2"]


def test_requests_are_rate_limited_and_only_transient_errors_are_retried(monkeypatch):
    status_codes = iter([503, 429, 200, 404])
    delays = []
    user_agents = set()

    def fake_urlopen(request, timeout):
        user_agents.add(request.get_header("User-agent"))
        if (status := next(status_codes)) != 200:
            raise HTTPError(request.full_url, status, "", None, None)
        return BytesIO(b"text")

    monkeypatch.setattr(file_tasks, "urlopen", fake_urlopen)
    monkeypatch.setattr(file_tasks, "time", SimpleNamespace(sleep=delays.append))
    requests = [pa.record_batch({"file_name": ["busy", "gone"]})]
    (responses,) = file_tasks.fetch_files(
        "https://archive.example", "tests", 1, 3, requests
    )
    assert (responses["content"].to_pylist(), delays, user_agents) == (
        [b"text", None],
        [1, 4, 16, 1],
        {"tests"},
    )


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    with scratch.materialized(spark.range(3), "numbers") as numbers:
        data_file = Path(numbers.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(checkpoint_dir) and data_file.exists()
    assert checkpoint_dir.exists() and not data_file.parent.exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        table = scratch.materialize(spark.range(1), "one")
        return Path(table.inputFiles()[0].removeprefix("file://"))

    outer_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_file, thread_file = write_scratch_file(), *run_concurrently(
            spark, write_scratch_file
        )
    assert (
        outer_file.exists()
        and write_scratch_file().exists()
        and not scoped_file.exists()
        and not thread_file.exists()
    )


def test_concurrent_temporary_settings_do_not_block_or_leak(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    barrier = Barrier(2, timeout=30)

    def read_override():
        with temporary_settings(spark, {conf_key: "1000000000"}):
            barrier.wait()
            return spark.conf.get(conf_key)

    assert (
        run_concurrently(spark, read_override, read_override) == ["1000000000"] * 2
        and spark.conf.get(conf_key) == "0"
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(conf={"spark.master": "yarn"})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(cluster_session) == "hdfs:///shared"

"""End-to-end CLI tests using on-disk index files and a local archive of synthetic filings."""

import pyarrow.parquet as pq
import pytest

from loantape.cli import main
from loantape.session import RECOMMENDED_SETTINGS
from loantape.streaming.panel import LivePanel
from loantape.streaming.runner import StreamHome
from tests import builders as build
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands `@` to a directory with index files, archive and dictionary."""
    lines = [
        build.entry(1, "p", "2021-01-05", "424B2"),
        build.entry(1, "a", "2021-02-05"),
    ]
    files = {
        "site/full-index/2021/QTR1/form.idx": "\r\n".join(build.INDEX_HEADER + lines),
        "site/edgar/data/1/a.txt": build.body(build.make_asset("7")),
        "site/edgar/data/1/b.txt": build.body(build.make_asset("8")),
    }
    build.write_files(tmp_path, files)
    dictionary = build.make_arrow_table("data_dictionary", build.dictionary_rows())
    pq.write_table(dictionary, tmp_path / "dictionary")
    original_conf = {
        name: spark.conf.get(name)
        for name in RECOMMENDED_SETTINGS
        if spark.conf.isModifiable(name)
    }
    yield lambda command: main(command.replace("@", f"{tmp_path}/").split())
    for name, value in original_conf.items():
        spark.conf.set(name, value)


FAST_FETCH_ARGS = "--user-agent tests --requests-per-second 1000"
FETCH_INDEX_COMMAND = f"fetch-index file://@site @files --start 2021-01-01 --as-of 2021-04-01 {FAST_FETCH_ARGS}"
ARCHIVE_ARGS = f"--archive-url file://@site {FAST_FETCH_ARGS}"


def read_loan_ids(spark, output_dir):
    return collect_sorted(
        spark.read.parquet(str(output_dir / "loan.parquet")), "loanID"
    )


def test_each_job_runs_standalone(spark, run, tmp_path):
    for command in (
        f"update-index @files @indexes --start 2021-01-01 --as-of 2021-07-01 {ARCHIVE_ARGS}",
        "index @files @indexes",
        f"classify @indexes @indexes {ARCHIVE_ARGS}",
        f"download @indexes @landed {ARCHIVE_ARGS}",
        "pack @landed @pack",
        "panels @indexes @elsewhere @dictionary @trusts --pack @pack",
        "panels @indexes @landed @dictionary @trusts --keep-extracts --waves 2",
        "migrate @trusts @landed @dictionary",
        "salvage @trusts @landed @salvaged",
        "inventory @landed @reports",
        "combine @trusts @out",
        "export @trusts @reports",
        "repair @reports @out",
        "query loan_histories @reports @out",
    ):
        assert run(command) == 0
    histories_df = spark.read.parquet(f"{tmp_path}/out/loan_histories.parquet")
    assert read_loan_ids(spark, tmp_path / "out") == [("0000000001-7",)]
    assert collect_sorted(histories_df, "loan_id") == [("0000000001-7",)]
    index_files_df = spark.read.parquet(f"{tmp_path}/indexes/index_files.parquet")
    for table in (
        "reports/landed_files.parquet",
        "out/repaired_months.parquet",
        "salvaged/loan",
    ):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1
    assert collect_sorted(index_files_df, "status", "entries") == [
        ("failed", 0),
        ("fetched", 2),
    ]


def test_full_run_followed_by_incremental_quarter(spark, run, tmp_path):
    assert (
        run(FETCH_INDEX_COMMAND)
        == run(f"run @files @dictionary @out {ARCHIVE_ARGS}")
        == 0
    )
    lines = [*build.INDEX_HEADER, build.entry(1, "b", "2021-05-05")]
    build.write_files(tmp_path, {"files/2021Q2_form.idx": "\n".join(lines)})
    assert run(f"add-quarter 2021Q2 @files @dictionary @out {ARCHIVE_ARGS}") == 0
    assert read_loan_ids(spark, tmp_path / "out/combined") == [
        ("0000000001-7",),
        ("0000000001-8",),
    ]


def test_invalid_input_logs_error_and_exits_with_status_1(run, tmp_path, caplog):
    build.write_files(tmp_path, {"files/2021Q1_form.idx": ""})
    assert run("index @files @indexes") == run("combine @nowhere @out") == 1
    assert "2021Q1_form.idx: no header" in caplog.text and "half written" in caplog.text


def test_job_backed_query_persists_job_output_tables(run, tmp_path, data_root):
    assert run(f"query index_build {data_root / 'sf0.001'} @out") == 0
    expected_tables = (
        "index_build.parquet",
        "indexes/asset_index.csv",
        "indexes/company_index.parquet",
    )
    assert all(
        (tmp_path / "out" / table / "_SUCCESS").exists() for table in expected_tables
    )


def test_query_stream_and_reclean_commands_agree_on_input_tables(
    spark, run, tmp_path, data_root
):
    tables_dir = data_root / "sf0.001"
    (tmp_path / "inbox/loan_reports").mkdir(parents=True)
    (tmp_path / "inbox/loan_reports/first.parquet").symlink_to(
        tables_dir / "loan_reports.parquet"
    )
    for command in (
        f"query clean_loans {tables_dir} @out",
        f"stream panel {tables_dir} @inbox @live",
        f"reclean {tables_dir} @trusts",
        "combine @trusts @out",
    ):
        assert run(command) == 0
    cleaned_df, combined_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name in ("clean_loans", "loan")
    )
    live_df = LivePanel(StreamHome(spark, f"{tmp_path}/live")).read().drop("stored_at")
    assert (
        collect_sorted(cleaned_df)
        == collect_sorted(combined_df)
        == collect_sorted(live_df)
        != []
    )

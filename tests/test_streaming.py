"""Tests for the streaming jobs, restarted after each input delivery. All filings are synthetic."""

from datetime import UTC, date, datetime
from itertools import batched, count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loantape.operators.cleaning import clean_loans
from loantape.sources.batches import AppendTable
from loantape.sources.tables import stream_table
from loantape.streaming.alerts import DefaultAlerts
from loantape.streaming.ingest import SubmissionIngest
from loantape.streaming.intake import IntakeCounts
from loantape.streaming.pairing import ReportStreamJoin
from loantape.streaming.panel import LivePanel, SubmissionPanel
from loantape.streaming.readiness import TrustReadiness
from loantape.streaming.runner import StreamHome
from loantape.streaming.tables import KeyedTable
from tests.builders import (
    make_arrow_table,
    make_asset,
    body,
    dictionary,
    make_df,
    make_report,
    write_files,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def home(spark, tmp_path):
    return StreamHome(spark, str(tmp_path / "home"), state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write a file to each table's input directory and run the job on all available data."""
    file_ids = count()

    def run(job, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{next(file_ids)}.parquet",
            )
        streams = (
            stream_table(spark, str(tmp_path / name), name, 1) for name in tables
        )
        query = job.start(*streams)
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def crash(deliver, monkeypatch):
    """Like `deliver`, but fail the micro-batch after the sink write and before Spark commits it."""
    original_append = AppendTable.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("crashed")

    def run(job, **tables):
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="crashed"):
                deliver(job, **tables)

    return run


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "key int, value int", ["key"], fold_every=2)


@pytest.fixture
def merge(spark, table):
    def run(batch_id, *rows):
        table.merge(
            make_df(spark, "key int, value int, is_deleted boolean", rows), batch_id
        )
        return collect_sorted(table.read())

    return run


def test_keyed_table_merge_is_idempotent_and_atomic(tmp_path, merge):
    assert merge(0, (None, 0, False), (1, 1, False)) == [(None, 0), (1, 1)]
    write_files(tmp_path, {"changes/batch_1/part-0.parquet": "cut off"})
    assert merge(0, (1, 9, False)) == [(None, 0), (1, 1)]
    assert merge(1, (None, 5, False), (1, 1, True)) == [(None, 5)]
    assert merge(2, (2, 2, False)) == merge(2, (2, 9, False)) == [(None, 5), (2, 2)]
    assert merge(3, (1, 3, False), (2, 2, True)) == [(None, 5), (1, 3)]


def test_compaction_preserves_rows_and_removes_obsolete_batches(tmp_path, table, merge):
    merge(0, *((key, 0, False) for key in range(300)))
    for batch_id in range(1, 6):
        current_rows = merge(batch_id, (7, batch_id, False))
    assert current_rows == [(key, 5 if key == 7 else 0) for key in range(300)]
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    existing_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch_*")
    }
    assert scanned_dirs == {"snapshots/batch_4", "changes/batch_5"}
    assert existing_dirs - scanned_dirs == {
        "snapshots/batch_2",
        "changes/batch_3",
        "changes/batch_4",
    }


@pytest.mark.parametrize("kind", [LivePanel, DefaultAlerts, IntakeCounts])
def test_micro_batch_updates_only_affected_state_without_reading_previous_output(
    spark, tmp_path, home, deliver, kind
):
    def make_defaulted_reports(loan_ids, month):
        return [
            make_report(str(loan_id), month, cik=str(loan_id), payment_status="3")
            for loan_id in loan_ids
        ]

    job = kind(home)
    deliver(
        job,
        loan_reports=[
            *make_defaulted_reports(range(300), 2),
            *make_defaulted_reports(range(300), 3),
        ],
    )
    assert [
        path.write_text("spoiled") for path in tmp_path.glob("home/*/changes/*/part-*")
    ]
    progress = deliver(
        job, loan_reports=make_defaulted_reports([7], 1) * 5000
    ).lastProgress
    assert {state.numRowsUpdated for state in progress.stateOperators} == {1}
    assert spark.read.parquet(f"{home.folder}/*/changes/batch_1").count() == 1


def test_live_panel_matches_batch_cleaning_after_each_micro_batch(
    spark, home, deliver, awkward_dir
):
    job, delivered_rows = LivePanel(home), []
    for rows in batched(
        pq.read_table(awkward_dir / "loan_reports.parquet").to_pylist(), 900
    ):
        deliver(job, loan_reports=rows)
        delivered_rows += rows
        expected = clean_loans(make_df(spark, "loan_reports", delivered_rows))
        assert_same_rows(job.read().toArrow(), expected.toArrow())


def test_edge_case_values_round_trip_through_state(spark, home, deliver):
    edge_case_report = make_report(
        report_id=2**63 - 1,
        trust_name='"\\\n\x00 🏢',
        servicer_name="",
        maturity_date=date.max,
        interest_rate=0.1 + 0.2,
        ending_balance=float("nan"),
        realized_loss=float("-inf"),
        stored_at=datetime(2021, 11, 7, 9, 30, 0, 123_456, UTC),
    )
    job = LivePanel(home)
    deliver(
        job,
        loan_reports=[
            make_report(report_id=-5),
            edge_case_report,
            make_report(report_id=2**63 - 2),
        ],
    )
    assert_same_rows(
        job.read().toArrow(), make_arrow_table("loan_reports", [edge_case_report])
    )


def test_dropped_rows_are_restored_when_modal_amount_changes(home, deliver, crash):
    job = LivePanel(home)
    deliver(
        job,
        loan_reports=[
            make_report(month=1),
            make_report(month=2, filed=2, original_amount=2000.0),
        ],
    )
    assert collect_sorted(job.read(), "accession") == [("1-1",)]
    crash(job, loan_reports=[make_report(month=3, original_amount=2000.0)])
    deliver(job, loan_reports=[make_report(month=2, filed=1)])
    assert collect_sorted(job.read(), "accession") == [("2-2",), ("3-1",)]


def test_alerts_are_raised_updated_and_retracted(home, deliver, crash):
    job = DefaultAlerts(home)
    deliver(
        job,
        loan_reports=[
            make_report(month=m, filed=2, payment_status="3") for m in (1, 2, None)
        ],
    )
    assert collect_sorted(job.read(), "accession", "default_periods") == [("1-2", 2)]
    crash(job, loan_reports=[make_report(month=1, filed=3)])
    deliver(job, loan_reports=[make_report(month=2, filed=1)])
    assert collect_sorted(job.read(), "accession", "default_periods") == [("2-2", 1)]
    deliver(job, loan_reports=[make_report(month=2, filed=3, payment_status=None)])
    assert job.read().isEmpty()


def test_intake_deduplicates_reports_across_batches_and_crashes(home, deliver, crash):
    job = IntakeCounts(home)
    first_report = make_report(filed=1)
    deliver(job, loan_reports=[first_report, first_report])
    crash(job, loan_reports=[make_report(filed=11, form_type="ABS-EE/A")])
    deliver(job, loan_reports=[first_report, make_report(filed=21)])
    assert collect_sorted(job.read().drop("cik")) == [
        (date(2025, 2, 1), 3, 1, 31, 21.0)
    ]


def test_unmatched_row_is_replaced_when_its_match_arrives(home, deliver):
    job, (a, b, c) = ReportStreamJoin(home), (
        make_report(loan_id, noi=7.0) for loan_id in "abc"
    )
    columns = ("loan_id", "match_status", "ending_balance", "noi")
    deliver(job, loan_reports=[a], property_reports=[b])
    assert collect_sorted(job.read(), *columns) == [
        ("a", "loan_only", 1000, None),
        ("b", "property_only", None, 7),
    ]
    deliver(job, loan_reports=[a, b, c], property_reports=[c, c])
    assert collect_sorted(job.read(), *columns) == [
        ("a", "loan_only", 1000, None),
        ("b", "both", 1000, 7),
        ("c", "both", 1000, 7),
    ]


def test_trust_is_ready_when_all_expected_files_have_landed(spark, home, deliver):
    job, early, late = TrustReadiness(home), *(
        datetime(2021, 1, day, tzinfo=UTC) for day in (1, 2)
    )
    entries = [("1", "x/a.txt"), ("1", "y/a.txt"), ("1", "x/b.txt"), ("2", "x/a.txt")]
    job.expect(make_df(spark, "cik string, file_name string", entries))
    deliver(job, landed_files=[("raw/1/a.txt", 5, late), ("raw/2/a.TXT", 5, late)])
    assert collect_sorted(job.read()) == [("1", 2, 1, 5, None), ("2", 1, 0, 0, None)]
    deliver(job, landed_files=[("raw/1/b.txt", 0, early)])
    ready, pending = collect_sorted(job.read())
    assert (ready[:4], ready[4].astimezone(UTC), pending[4]) == (
        ("1", 2, 2, 5),
        late,
        None,
    )


def test_ingest_quarantines_entire_submissions_and_recovers_without_duplicates(
    home, deliver, crash
):
    job = SubmissionIngest(home, dictionary())
    texts = [
        body(make_asset(), make_asset()),
        None,
        body(make_asset(), make_asset("2", "abc")),
        body("<assets/>"),
    ]
    rows = [
        {"accession": accession, "body": text} for accession, text in zip("abcd", texts)
    ]
    crash(job, submissions=rows[:2])
    deliver(job, submissions=rows[2:])
    assert collect_sorted(job.read()) == [
        ("a", None, 2, 2, 2000),
        ("b", "no_asset_block", 0, 0, None),
        ("c", "bad_numeric", 0, 0, None),
        ("d", None, 0, 0, None),
    ]


def test_out_of_order_submissions_are_applied_in_filing_order(
    spark, home, deliver, crash
):
    texts = {
        "first": body(
            make_asset("9", endingBalanceAmount=9),
            make_asset("1", endingBalanceAmount=1),
        ),
        "amendment": body(make_asset("1", 2000, endingBalanceAmount=2)),
        "second": body(make_asset("1", month=2, endingBalanceAmount=3)),
        "third": body(make_asset("1", 2000, month=3, endingBalanceAmount=4)),
        "failing": body(make_asset("9"), make_asset("1", "abc")),
        "not eligible": body(make_asset("5", "abc")),
    }
    entries = [
        ("T", entry_no, name, 1) for entry_no, name in enumerate(list(texts)[:-1])
    ]
    entries += [("U", 1, "third", 1), ("V", 1, "third", 0)]
    schema = "cik string, entry_no bigint, accession string, size_bytes bigint"
    job = SubmissionPanel(home, dictionary())
    job.settle(make_df(spark, schema, entries))

    def make_submissions(*names):
        return [{"accession": name, "body": texts[name]} for name in names]

    deliver(job, submissions=make_submissions("second", "amendment", "not eligible"))
    assert collect_sorted(job.read(), "loanID", "endingBalanceAmount") == [("T-1", 3)]
    crash(job, submissions=make_submissions("failing", "third"))
    deliver(job, submissions=make_submissions("first"))
    assert job.read().schema == dictionary().schema("loan")
    assert collect_sorted(job.read(), "loanID", "endingBalanceAmount") == [
        ("T-1", 2),
        ("T-1", 4),
        ("T-9", 9),
        ("U-1", 4),
    ]
    assert collect_sorted(
        job.quarantine.read(), "CIK", "accessionNumber", "reason"
    ) == [("T", "failing", "bad_numeric"), ("V", "third", "no_asset_block")]

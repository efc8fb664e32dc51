"""Incrementally maintain the cleaned loan panel from late and out-of-order reports or submissions.

A period's latest report stays in its loan's state even if it fails the amount check. It still
supersedes older reports and counts toward the modal amount, and it re-enters the panel if the
loan's modal amount changes to match it.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantape.functions.numbers import amount_bucket
from loantape.operators import assets, panels
from loantape.operators.cleaning import DEFAULT_REPORT_COLUMNS, ReportColumns
from loantape.session import run_concurrently
from loantape.sources.batches import AppendTable
from loantape.sources.dictionary import DataDictionary
from loantape.sources.extract_store import FILINGS_SCHEMA
from loantape.sources.scratch import materialized
from loantape.sources.tables import SCHEMAS
from loantape.streaming.runner import StreamHome
from loantape.streaming.standing import Report, stream_view_changes
from loantape.streaming.tables import INITIAL_BATCH_ID

_FAILURE_SCHEMA = (
    "CIK string, entry_no bigint, accessionNumber string, reason string, detail string"
)


def _modal_amount_view(standing: Mapping[str, Report]) -> dict[str, tuple[str, int]]:
    counts = Counter(report.mark for report in standing.values() if report.mark)
    modal_amount = min(
        counts, key=lambda amount: (-counts[amount], float(amount)), default=None
    )
    return {
        period: (report.row, 0)
        for period, report in standing.items()
        if report.mark == modal_amount
    }


def panel_changes(
    reports: DataFrame,
    columns: ReportColumns = DEFAULT_REPORT_COLUMNS,
    is_notice: Column | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes each micro-batch makes to the `clean_loans` result."""
    return stream_view_changes(
        reports, columns, amount_bucket(columns.amount), _modal_amount_view, is_notice
    )


class LivePanel:
    """A stored panel that, after each micro-batch, equals `clean_loans` over all reports so far."""

    def __init__(self, home: StreamHome):
        self._home = home
        self._panel = home.table(
            "panel", SCHEMAS["loan_reports"], DEFAULT_REPORT_COLUMNS.key
        )

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `loan_reports` rows."""
        return self._home.start(panel_changes(reports), self._panel.merge)

    def read(self) -> DataFrame:
        """Return the current cleaned panel."""
        return self._panel.read()


class SubmissionPanel:
    """A stored panel that, after each micro-batch, matches the panel job over all filings so far.

    Precedence follows filing order, not arrival order. An eligible filing that fails is sent to
    `quarantine` in full and supersedes no existing rows. Each submission is parsed in the task
    that reads it, and only the extracted rows are joined.
    """

    def __init__(self, home: StreamHome, dictionary: DataDictionary):
        panels.validate_key_variables(dictionary)
        self._home = home
        self._dictionary = dictionary
        self._eligible = AppendTable(
            home.spark, f"{home.folder}/eligible", FILINGS_SCHEMA
        )
        self._panel = home.table(
            "panel", dictionary.schema("loan").toDDL(), panels.PANEL_REPORT_COLUMNS.key
        )
        self.quarantine = AppendTable(
            home.spark, f"{home.folder}/quarantine", _FAILURE_SCHEMA
        )

    def is_settled(self) -> bool:
        """Return whether the eligible filings have been registered."""
        return self._eligible.has_batch(INITIAL_BATCH_ID)

    def settle(self, filings: DataFrame) -> None:
        """Register the eligible filings, including their `size_bytes`. Later calls are no-ops."""
        self._eligible.append(filings, INITIAL_BATCH_ID)

    def start(self, submissions: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `submissions` rows, ignoring any with no eligible entry."""
        if not self.is_settled():
            raise RuntimeError(
                "Call settle() with the eligible filings before the first start."
            )
        bodies = submissions.select("accession", "body")
        extracts = assets.extract_submissions(bodies, self._dictionary, ["loan"])
        loans_or_failures = panels.get_loans_or_failure(self._eligible.read(), extracts)
        changes = panel_changes(
            loans_or_failures,
            panels.PANEL_REPORT_COLUMNS,
            is_notice=F.isnotnull("reason"),
        )
        return self._home.start(changes, self._store)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        with materialized(changes, "batch-changes") as batch_df:
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    self._panel.merge, batch_df.filter(F.isnull("reason")), batch_id
                ),
                partial(
                    self.quarantine.append,
                    batch_df.filter(F.isnotnull("reason")),
                    batch_id,
                ),
            )

    def read(self) -> DataFrame:
        """Return the current cleaned panel, with the schema of the data dictionary's loan sheet."""
        return self._panel.read()

"""Alert on loans reported 90 days delinquent, and update the alerts as reports are amended."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantape import rules
from loantape.operators.cleaning import DEFAULT_REPORT_COLUMNS
from loantape.streaming.runner import StreamHome
from loantape.streaming.standing import Report, stream_view_changes

_ALERT_SCHEMA = """
    loan_id string, period_end date, report_id bigint, accession string, ending_balance double,
    default_periods bigint
"""


def _earliest_default_view(
    standing: Mapping[str, Report],
) -> dict[str, tuple[str, int]]:
    default_reports = [report for report in standing.values() if report.mark]
    if not default_reports:
        return {}
    earliest = min(
        default_reports, key=lambda report: tuple(map(int, report.mark.split()))
    )
    return {"alert": (earliest.row, len(default_reports))}


class DefaultAlerts:
    """Maintains one alert per loan whose current reports show a default, for the earliest period.

    Each loan's state tracks the current report per period, but stores values only for defaults.
    """

    def __init__(self, home: StreamHome):
        self._home = home
        self._alerts = home.table("alerts", _ALERT_SCHEMA, ["loan_id"])

    def start(self, reports_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `loan_reports` rows."""
        dated_df = reports_df.filter(F.isnotnull("period_end")).select(
            *DEFAULT_REPORT_COLUMNS.key,
            *DEFAULT_REPORT_COLUMNS.order,
            "accession",
            "ending_balance",
            "payment_status"
        )
        sort_key = F.format_string("%d %d", F.unix_date("period_end"), "report_id")
        default_marker = F.when(
            F.col("payment_status") == rules.DEFAULT_STATUS, sort_key
        )
        changes_df = stream_view_changes(
            dated_df, DEFAULT_REPORT_COLUMNS, default_marker, _earliest_default_view
        )
        alerts_df = changes_df.withColumnRenamed("support", "default_periods")
        return self._home.start(alerts_df, self._alerts.merge)

    def read(self) -> DataFrame:
        """Return the currently active alerts."""
        return self._alerts.read()

"""Monitor the number of loan reports ingested per trust and day, and their ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantape import rules
from loantape.functions.dates import utc_date
from loantape.streaming.runner import StreamHome
from loantape.streaming.standing import deduplicate_before_shuffle

_DAILY_KEY_COLUMNS = ["cik", "stored_day"]
_COUNTS_SCHEMA = """
    cik string, stored_day date, reports bigint, amended_reports bigint, max_lag_days int,
    mean_lag_days double
"""


class IntakeCounts:
    """Daily report counts, deduplicated by report ID no matter how late a duplicate arrives.

    The state store holds the IDs seen and the daily totals. A micro-batch only accesses the state
    for its own keys.
    """

    def __init__(self, home: StreamHome):
        self._home = home
        self._counts = home.table("counts", _COUNTS_SCHEMA, _DAILY_KEY_COLUMNS)

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `loan_reports` rows."""
        reports_with_lag = reports.withColumn(
            "stored_day", utc_date("stored_at")
        ).select(
            "report_id",
            *_DAILY_KEY_COLUMNS,
            F.datediff("stored_day", "date_filed").alias("lag_days"),
            (F.col("form_type") == rules.AMENDMENT_FORM).alias("is_amended"),
        )
        daily_counts = (
            deduplicate_before_shuffle(reports_with_lag, ["report_id"], "report_id")
            .dropDuplicates(["report_id"])
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(
                F.count("*").alias("reports"),
                F.count_if("is_amended").alias("amended_reports"),
                F.max("lag_days").alias("max_lag_days"),
                F.avg("lag_days").alias("mean_lag_days"),
            )
        )
        return self._home.start(daily_counts, self._counts.merge)

    def read(self) -> DataFrame:
        """Return report counts and lag statistics per trust and UTC ingestion date."""
        return self._counts.read()

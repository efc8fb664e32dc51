"""Join the loan and property rows of each asset record, which arrive on separate streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantape.streaming.runner import StreamHome

_SCHEMA = """
    report_id bigint, match_status string, loan_id string, period_end date, ending_balance double,
    property_type string, valuation double, noi double
"""


class ReportStreamJoin:
    """A stream-stream full outer join that allows either side to arrive arbitrarily late.

    Spark's built-in stream-stream outer join requires a watermark and would miss later matches.
    Instead, both sides are unioned into one aggregation: an unmatched row is written immediately
    and updated when the other side arrives.
    """

    def __init__(self, home: StreamHome):
        self._home = home
        self._records = home.table("records", _SCHEMA, ["report_id"])

    def start(self, loans: DataFrame, properties: DataFrame) -> StreamingQuery:
        """Start the query on streams of `loan_reports` and `property_reports` rows."""
        loan_struct = F.struct("loan_id", "period_end", "ending_balance").alias("loan")
        property_struct = F.struct(
            "loan_id", "property_type", "valuation", "noi"
        ).alias("site")
        match_status = F.when(F.isnull("site"), "loan_only").when(
            F.isnull("loan"), "property_only"
        )
        joined = (
            loans.select("report_id", loan_struct)
            .unionByName(
                properties.select("report_id", property_struct),
                allowMissingColumns=True,
            )
            .groupBy("report_id")
            .agg(
                *(
                    F.first(side, ignorenulls=True).alias(side)
                    for side in ("loan", "site")
                )
            )
            .select(
                "report_id",
                match_status.otherwise("both").alias("match_status"),
                F.coalesce("loan.loan_id", "site.loan_id").alias("loan_id"),
                *("loan.period_end", "loan.ending_balance"),
                *("site.property_type", "site.valuation", "site.noi"),
            )
        )
        return self._home.start(joined, self._records.merge)

    def read(self) -> DataFrame:
        """Return one row per record, with a `match_status` of both, loan_only or property_only."""
        return self._records.read()

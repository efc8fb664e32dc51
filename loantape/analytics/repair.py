"""Fill gaps in the monthly panel and impute invalid values.

All steps use per-loan windows, which hold at most one row per calendar month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.analytics.monthly import loan_history_window
from loantape.functions.dates import month_number

REPAIR_FIELDS = ("ending_balance", "payment_status", "valuation", "occupancy", "noi")

# A balance above this multiple of the loan's original amount is invalid.
MAX_BALANCE_MULTIPLE = 2

_KEY_COLUMNS = ["loan_id", "report_month"]


def repair_monthly_panel(months: DataFrame) -> DataFrame:
    """Return a row for every month from each loan's first to last, with `REPAIR_FIELDS` repaired.

    An invalid or missing balance between two valid ones is linearly interpolated by calendar month.
    Any other invalid or missing value is forward-filled from the loan's last valid value, or null
    if there is none. `reported` flags months present in the input, and `changes` lists each
    modified value with the `method` used.
    """
    ffill_window = loan_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A running frame in descending order is linear; an unbounded following frame is quadratic.
    desc_window = Window.partitionBy("loan_id").orderBy(F.desc("report_month"))
    bfill_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    valid_exprs = _valid_value_exprs()
    month = month_number("report_month")
    balance = valid_exprs["ending_balance"]
    point = F.when(
        balance.isNotNull(), F.struct(month.alias("month"), balance.alias("balance"))
    )
    start, end = (
        F.last(point, ignorenulls=True).over(w) for w in (ffill_window, bfill_window)
    )
    ffill_exprs = {
        name: F.last(expr, ignorenulls=True).over(ffill_window)
        for name, expr in valid_exprs.items()
    }
    panel = _fill_missing_months(months).withColumns(
        ffill_exprs | {"last": start, "following": end}
    )

    start, end = F.col("last"), F.col("following")
    scaled_delta = (end.balance - start.balance) * (month - start.month)
    interpolated = start.balance + F.try_divide(scaled_delta, end.month - start.month)
    panel = panel.withColumn(
        "ending_balance", F.coalesce(interpolated, "ending_balance")
    )

    def build_change_entry(name: str) -> Column:
        old, new = F.col("old")[name], F.col(name)
        method = (
            F.when(new.isNull(), "cleared")
            .when(valid_exprs[name].isNotNull(), "rescaled")
            .when(
                interpolated.isNotNull() & F.lit(name == "ending_balance"),
                "interpolated",
            )
            .otherwise("carried_forward")
        )
        fields = {
            "column_name": F.lit(name),
            "old_value": old,
            "new_value": new,
            "method": method,
        }
        entry = F.struct(
            *(value.cast("string").alias(key) for key, value in fields.items())
        )
        return F.when(~old.eqNullSafe(new), entry)

    changes = F.array_compact(F.array(*map(build_change_entry, REPAIR_FIELDS))).alias(
        "changes"
    )
    return panel.select(
        *_KEY_COLUMNS,
        "cik",
        F.isnotnull("old").alias("reported"),
        *REPAIR_FIELDS,
        changes
    )


def repaired_panel(repaired: DataFrame) -> DataFrame:
    """Replace `changes` in the `repair_monthly_panel` output with the `repaired_fields` names."""
    field_names = F.array_join("changes.column_name", ",")
    return repaired.withColumn("repaired_fields", field_names).drop("changes")


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per change: loan, month, column, old and new values as strings, and method."""
    return repaired.select(*_KEY_COLUMNS, F.inline("changes"))


def _fill_missing_months(months: DataFrame) -> DataFrame:
    """Insert rows for missing months. `old` holds the reported values and is null in new rows."""
    next_month = F.lead("report_month").over(loan_history_window())
    num_missing = F.coalesce(
        month_number(next_month) - month_number("report_month") - 1, F.lit(0)
    )
    return (
        months.withColumn("missing", num_missing)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "missing")))
        .select(
            "loan_id",
            F.add_months("report_month", "later").alias("report_month"),
            "cik",
            F.when(
                F.col("later") == 0, F.struct("original_amount", *REPAIR_FIELDS)
            ).alias("old"),
        )
    )


def _valid_value_exprs() -> dict[str, Column]:
    """Map each of `REPAIR_FIELDS` to its value if valid, else null. Rescales percent occupancy."""
    old = F.col("old")
    occupancy = F.when(old.occupancy > 1, old.occupancy / 100).otherwise(old.occupancy)
    is_valid_balance = old.ending_balance.between(
        0, MAX_BALANCE_MULTIPLE * old.original_amount
    )
    is_valid_status = old.payment_status.isin(
        *rules.PERFORMING_STATUSES, *rules.DELINQUENT_STATUSES
    )
    return {
        "ending_balance": F.when(is_valid_balance, old.ending_balance),
        "payment_status": F.when(is_valid_status, old.payment_status),
        "valuation": F.when(old.valuation > 0, old.valuation),
        "occupancy": F.when(occupancy.between(0, 1), occupancy),
        "noi": old.noi,
    }

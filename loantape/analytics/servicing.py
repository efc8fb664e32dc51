"""Servicing analytics: servicer tenures and workout code usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.analytics.monthly import loan_history_window
from loantape.functions.text import canonical_name
from loantape.functions.values import split_codes

CODE_FIELDS = (
    "repurchase_codes",
    "liquidation_codes",
    "workout_codes",
    "modification_codes",
)


def compute_servicer_tenures(months: DataFrame) -> DataFrame:
    """Build each loan's servicer history (SCD Type 2), ignoring case and spacing in names."""
    is_transfer = ~F.equal_null(
        "servicer", F.lag("servicer").over(loan_history_window())
    )
    tenures = (
        months.select(
            "loan_id", "report_month", canonical_name("servicer_name").alias("servicer")
        )
        .filter(F.isnotnull("servicer"))
        .withColumn("transferred", is_transfer)
        .withColumn("tenure", F.count_if("transferred").over(loan_history_window()))
        .groupBy("loan_id", "tenure", "servicer")
        .agg(
            F.min("report_month").alias("valid_from"), F.count("*").alias("months_seen")
        )
    )
    tenure_window = Window.partitionBy("loan_id").orderBy("tenure")
    return tenures.select(
        "loan_id",
        "valid_from",
        F.lead("valid_from").over(tenure_window).alias("valid_until"),
        "servicer",
        F.lag("servicer").over(tenure_window).alias("previous_servicer"),
        "months_seen",
    )


def count_workout_code_usage(loans: DataFrame) -> DataFrame:
    """Count reports, distinct loans and distinct trusts per code and year."""
    group_cols = ["code_field", "code", "report_year"]
    code_map = F.map_from_arrays(F.lit(list(CODE_FIELDS)), F.array(*CODE_FIELDS))
    # Pre-aggregating by loan needs no shuffle and leaves far fewer rows for the distinct counts.
    return (
        loans.withColumn("report_year", F.year("period_end"))
        .select(
            "loan_id",
            "cik",
            "report_year",
            F.explode(code_map).alias("code_field", "codes"),
        )
        .withColumn("code", F.explode(split_codes("codes")))
        .groupBy("loan_id", "cik", *group_cols)
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("reports"),
            F.count_distinct("loan_id").alias("loans"),
            F.count_distinct("cik").alias("trusts"),
        )
    )

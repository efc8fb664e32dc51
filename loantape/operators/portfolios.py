"""Build the multi-property loan panel, which complements the single-property panels, and pool totals.

A portfolio loan is a loan whose layout is not `plain` in at least one filing. All of its reports
are included, even for months in which it lists one property or none.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.operators import cleaning
from loantape.operators.folding import FILING_KEY
from loantape.operators.panels import PANEL_REPORT_COLUMNS, loan_id
from loantape.operators.skew import join_hot_keys
from loantape.sources.waves import semi_join_by_position

PANEL_CLASSES = ("in_portfolio_panel", "in_single_panel")
REPORT_CLASSES = (*PANEL_CLASSES, "superseded", "without_property", "bad_amount")

_PORTFOLIO_REPORT_COLUMNS = replace(
    PANEL_REPORT_COLUMNS, loan="loan_id", filing="accession"
)
_LOAN_KEY = ["cik", "loan_id"]
_REPORT_KEY = [*FILING_KEY, "loan_id"]
_BALANCE_COLUMN = "endingBalanceAmount"


def _get_portfolio_ids(consolidated_loans: DataFrame) -> DataFrame:
    return (
        consolidated_loans.filter(F.col("layout") != "plain")
        .select(*_LOAN_KEY)
        .distinct()
    )


def _flatten_terms(loans: DataFrame) -> DataFrame:
    return loans.select(*loans.drop("terms", "listings").columns, "terms.*")


def filter_portfolio_loans(consolidated_loans: DataFrame) -> DataFrame:
    """Return all consolidated loan reports that belong to portfolio loans."""
    return semi_join_by_position(
        consolidated_loans, _get_portfolio_ids(consolidated_loans), _LOAN_KEY
    )


def build_portfolio_panel(loans: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one cleaned row per portfolio loan and period, with its matched `properties`.

    `stated_count` and `listed_count` show where a summary is reported in place of individual
    properties. `is_kept` flags reports that are also selected for the single-property panel.
    `properties_added` and `properties_released` count changes since the loan's previous period
    and are null in its first period.
    """
    property_id = F.concat("loan_id", F.lit(":"), F.col("property_no").cast("string"))
    property_struct = F.struct(
        *listings.drop(*_REPORT_KEY, "accession").columns,
        property_id.alias("property_id"),
    )
    # Each collected array is limited to one loan's listings in one filing.
    properties_by_report = listings.groupBy(*_REPORT_KEY).agg(
        F.sort_array(F.collect_list(property_struct)).alias("properties")
    )
    reports = _flatten_terms(loans).join(properties_by_report, _REPORT_KEY, "left")
    period_begin, period_end = _PORTFOLIO_REPORT_COLUMNS.period
    current_properties = F.array_compact("properties.property_no")
    previous_properties = F.lag(current_properties).over(
        Window.partitionBy("loan_id").orderBy(period_end, period_begin)
    )
    return (
        cleaning.clean_loans(reports, _PORTFOLIO_REPORT_COLUMNS)
        .withColumn("properties", F.coalesce("properties", F.array()))
        .withColumn(
            "properties_added",
            F.array_size(F.array_except(current_properties, previous_properties)),
        )
        .withColumn(
            "properties_released",
            F.array_size(F.array_except(previous_properties, current_properties)),
        )
    )


def allocate_portfolio_balances(panel: DataFrame) -> DataFrame:
    """Allocate each loan's balance across its listings, returning one row per listing and period.

    `allocation_basis` is `valuation` if every listing has a valid valuation, and `even` otherwise.
    A loan without listings gets a single `unlisted` row. Summing `allocated_balance` by location
    or property type therefore counts each loan exactly once.
    """
    valuations = F.transform(
        "properties.valuationAmount",
        lambda value: F.when((value > 0) & (value < math.inf), value),
    )
    total_valuation = F.aggregate(
        valuations, F.lit(0.0), lambda acc, value: acc + value
    )
    has_valuations = F.col("total") > 0
    listed_count = F.col("listed_count")
    valuation_share = F.when(has_valuations, F.col("valuationAmount") / F.col("total"))
    allocation_basis = (
        F.when(has_valuations, "valuation")
        .when(listed_count > 0, "even")
        .otherwise("unlisted")
    )
    loan_columns = [
        "loan_id",
        "cik",
        "accession",
        *_PORTFOLIO_REPORT_COLUMNS.period,
        "stated_count",
        "listed_count",
    ]
    return (
        panel.withColumn("total", total_valuation)
        .select(*loan_columns, "total", _BALANCE_COLUMN, F.inline_outer("properties"))
        .withColumn("allocation_basis", allocation_basis)
        .withColumn(
            "loan_share",
            valuation_share.otherwise(1 / F.greatest(listed_count, F.lit(1))),
        )
        .withColumn("allocated_balance", F.col("loan_share") * F.col(_BALANCE_COLUMN))
        .drop("total", _BALANCE_COLUMN)
    )


def classify_reports(
    asset_records: DataFrame, consolidated_loans: DataFrame
) -> DataFrame:
    """Label each consolidated loan report with the panel that contains it or its exclusion reason.

    `report_class` is the first matching entry of `REPORT_CLASSES`. `asset_records` holds the assets
    before consolidation.
    """
    reports = _flatten_terms(consolidated_loans)
    single_property_loans = _flatten_terms(asset_records.filter("is_kept")).withColumn(
        "loan_id", loan_id("cik", "asset_number")
    )
    for flag_column, lookup_df, join_key in (
        ("is_portfolio", _get_portfolio_ids(consolidated_loans), _LOAN_KEY),
        (
            "in_portfolio",
            cleaning.clean_loans(
                _flatten_terms(filter_portfolio_loans(consolidated_loans)),
                _PORTFOLIO_REPORT_COLUMNS,
            ),
            _REPORT_KEY,
        ),
        (
            "in_single",
            cleaning.clean_loans(single_property_loans, _PORTFOLIO_REPORT_COLUMNS),
            [*FILING_KEY, "asset_pos"],
        ),
    ):
        reports = join_hot_keys(
            reports,
            lookup_df.select(*join_key, F.lit(True).alias(flag_column)),
            join_key,
            "left",
        )
    latest_entries = (
        _flatten_terms(consolidated_loans)
        .groupBy(*_PORTFOLIO_REPORT_COLUMNS.key)
        .agg(F.max("entry_no").alias("last_entry"))
    )
    report_class = (
        F.when(F.col("in_portfolio"), "in_portfolio_panel")
        .when(F.col("in_single"), "in_single_panel")
        .when(F.col("entry_no") < F.col("last_entry"), "superseded")
        .when(~F.col("is_kept") & F.isnull("is_portfolio"), "without_property")
        .otherwise("bad_amount")
    )
    return join_hot_keys(reports, latest_entries, _PORTFOLIO_REPORT_COLUMNS.key).select(
        *_REPORT_KEY,
        "accession",
        F.col(_PORTFOLIO_REPORT_COLUMNS.period[1]).alias("period_end"),
        F.col(_BALANCE_COLUMN).alias("ending_balance"),
        report_class.alias("report_class"),
    )


def pool_totals(classified_reports: DataFrame) -> DataFrame:
    """Count reports by class and sum the panel balances for each trust and period end."""
    report_class = F.col("report_class")
    balance = F.col("ending_balance")
    return classified_reports.groupBy("cik", "period_end").agg(
        F.count("*").alias("reports"),
        *(F.count_if(report_class == name).alias(name) for name in REPORT_CLASSES),
        F.sum(F.when(report_class == "in_portfolio_panel", balance)).alias(
            "portfolio_balance"
        ),
        F.sum(F.when(report_class.isin(*PANEL_CLASSES), balance)).alias("pool_balance"),
    )

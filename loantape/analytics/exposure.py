"""Exposure analytics: balance breakdowns, concentration, maturities and credit ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.analytics.monthly import (
    loan_history_window,
    filter_outstanding_loans,
    with_properties,
)
from loantape.functions.numbers import positive, sum_where, weighted_mean
from loantape.operators.skew import last_per_key

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_NUM_LOAN_SHARDS = 64


def grain(labels: Sequence[str]) -> Column:
    """Label the four grouping sets of a two-column cube, finest to grand total. Use in `agg`."""
    return F.get(F.lit(list(labels)), F.grouping_id().cast("int")).alias("grain")


def build_maturity_schedule(months: DataFrame, properties: DataFrame) -> DataFrame:
    """Aggregate each loan's latest reported balance by property type and maturity year."""
    yearly_totals = (
        filter_outstanding_loans(last_per_key(months, ["loan_id"], ["report_month"]))
        .transform(with_properties, properties)
        .groupBy("property_type", F.year("maturity_date").alias("maturity_year"))
        .agg(
            F.count("*").alias("loans"),
            F.sum("ending_balance").alias("balance"),
            weighted_mean(F.col("interest_rate"), F.col("ending_balance")).alias(
                "weighted_rate"
            ),
        )
    )
    year_window = Window.partitionBy("property_type").orderBy(
        F.asc_nulls_last("maturity_year")
    )
    total_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("balance").over(year_window) / F.sum("balance").over(
        total_window
    )
    return yearly_totals.withColumn("cumulative_share", cumulative_share)


def build_exposure_cube(months: DataFrame) -> DataFrame:
    """Aggregate monthly exposure by state and property type, with all subtotals."""
    month = "report_month"
    state = "state_code"
    prop_type = "property_type"
    # Pre-aggregate by trust, because the grouping sets expand each input row into four.
    trust_totals = (
        filter_outstanding_loans(months)
        .groupBy(month, state, prop_type, "cik")
        .agg(
            F.count("*").alias("loans"),
            F.sum("ending_balance").alias("balance"),
            sum_where(F.col("is_delinquent"), "ending_balance").alias(
                "delinquent_balance"
            ),
        )
    )
    grouping_sets = [
        [month, state, prop_type],
        [month, state],
        [month, prop_type],
        [month],
    ]
    return (
        trust_totals.groupingSets(grouping_sets, month, state, prop_type)
        .agg(
            grain(["state_type", "state", "type", "total"]),
            F.count_distinct("cik").alias("trusts"),
            *(
                F.sum(name).alias(name)
                for name in ("loans", "balance", "delinquent_balance")
            ),
        )
        .select(
            month,
            "grain",
            state,
            prop_type,
            "loans",
            "trusts",
            "balance",
            "delinquent_balance",
        )
    )


def compute_trust_concentration(months: DataFrame) -> DataFrame:
    """Compute the largest loan, top-10 share and Herfindahl index per trust and month.

    Loans are ranked within hash shards, and each shard contributes only its totals and top 10.
    This spreads a skewed trust across many tasks and needs a single pass over the panel.
    """
    balance, top_n = F.col("ending_balance"), 10
    group_cols = ["cik", "report_month"]
    sort_key = F.struct((-balance).alias("negated"), "loan_id")
    rank = F.row_number().over(
        Window.partitionBy(*group_cols, "shard").orderBy(sort_key)
    )
    ranked = (
        filter_outstanding_loans(months)
        .withColumn("shard", F.pmod(F.xxhash64("loan_id"), F.lit(_NUM_LOAN_SHARDS)))
        .withColumn("leader", F.when(rank <= top_n, sort_key))
    )
    totals = ranked.groupBy(*group_cols).agg(
        F.count("*").alias("loans"),
        F.sum(balance).alias("balance"),
        F.sum(balance * balance).alias("squares"),
        F.slice(F.sort_array(F.collect_list("leader")), 1, top_n).alias("leaders"),
    )
    top_balance = F.aggregate(
        "leaders.negated", F.lit(0.0), lambda acc, negated: acc - negated
    )
    return totals.select(
        *group_cols,
        "loans",
        "balance",
        F.col("leaders")[0]["loan_id"].alias("largest_loan"),
        F.least(top_balance / F.col("balance"), F.lit(1.0)).alias("top10_share"),
        (F.col("squares") / F.pow("balance", 2)).alias("concentration"),
    )


def compute_balance_rollforward(months: DataFrame) -> DataFrame:
    """Reconcile each trust's monthly balance change, for loans that report a balance that month.

    A loan's opening balance is its last reported balance; without one, it counts as `entered`.
    The residual after prepayments and losses is `repaid` for a decrease and `unexplained_growth`
    for an increase, which suggests a reporting error or capitalized interest.
    """
    balance = F.col("ending_balance")
    opening_balance = F.lag(balance).over(loan_history_window())
    prepaid, written_off = (
        F.when(F.isnotnull("opening"), F.coalesce(name, F.lit(0.0)))
        for name in ("prepaid_principal", "realized_loss")
    )
    residual = F.col("opening") - prepaid - written_off - balance
    movements = {
        "opening_balance": F.col("opening"),
        "entered": F.when(F.isnull("opening"), balance),
        "repaid": F.when(residual > 0, residual),
        "prepaid": prepaid,
        "written_off": written_off,
        "unexplained_growth": F.when(residual < 0, -residual),
        "closing_balance": balance,
    }
    totals = (
        F.sum(F.coalesce(expr, F.lit(0.0))).alias(name)
        for name, expr in movements.items()
    )
    return (
        months.filter(balance.isNotNull())
        .withColumn("opening", opening_balance)
        .groupBy("cik", "report_month")
        .agg(F.count("*").alias("loans"), *totals)
    )


def with_credit_ratios(months: DataFrame) -> DataFrame:
    """Add debt service coverage, LTV and debt yield, using forward-filled NOI and valuation."""
    history_window = loan_history_window()
    forward_filled = months.withColumns(
        {
            "known_noi": F.last("noi", ignorenulls=True).over(history_window),
            "known_valuation": F.last(positive("valuation"), ignorenulls=True).over(
                history_window
            ),
        }
    )
    return forward_filled.withColumns(
        {
            "debt_coverage": F.col("known_noi") / (12 * positive("scheduled_payment")),
            "loan_to_value": F.col("ending_balance") / F.col("known_valuation"),
            "debt_yield": F.col("known_noi") / positive("ending_balance"),
        }
    )


def compute_leverage_quantiles(months: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate LTV percentiles by property type and year, with a rank error of 1 / `accuracy`."""
    ltv = F.col("ending_balance") / F.col("valuation")
    percentiles = F.percentile_approx(ltv, list(_PERCENTILES.values()), accuracy)
    return (
        filter_outstanding_loans(months)
        .filter(F.col("valuation") > 0)
        .groupBy("property_type", F.year("report_month").alias("report_year"))
        .agg(
            F.count("*").alias("observations"),
            *(percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        )
    )

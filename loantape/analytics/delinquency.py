"""Delinquency rates and spells, roll rates between payment states, and loss probabilities."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.analytics.monthly import (
    loan_history_window,
    adjacent_month_value,
    filter_outstanding_loans,
    with_properties,
)
from loantape.functions.dates import month_number
from loantape.functions.numbers import sum_where

STATES = ("current", "late30", "late60", "late90", "paid", "loss")
_STATUS_TO_STATE = {
    "0": "current",
    "B": "current",
    "1": "late30",
    "2": "late60",
    "3": "late90",
}

# Repeated squaring of the transition matrix gives a 2^50-month horizon, effectively infinite.
_NUM_MATRIX_SQUARINGS = 50


def compute_delinquency_rates(months: DataFrame) -> DataFrame:
    """Compute monthly and trailing 12-month delinquency rates by balance, per property type."""
    monthly_totals = (
        filter_outstanding_loans(months)
        .groupBy("property_type", "report_month")
        .agg(
            F.count("*").alias("loans"),
            F.count_if("is_delinquent").alias("delinquent_loans"),
            F.sum("ending_balance").alias("balance"),
            sum_where(F.col("is_delinquent"), "ending_balance").alias("late"),
        )
    )
    month_window = Window.partitionBy("property_type").orderBy(
        month_number("report_month")
    )
    ttm_window = month_window.rangeBetween(-11, 0)
    share_exprs = {
        "delinquent_share": F.col("late") / F.col("balance"),
        "trailing_share": F.sum("late").over(ttm_window)
        / F.sum("balance").over(ttm_window),
    }
    return monthly_totals.withColumns(share_exprs).drop("late")


def payment_state() -> Column:
    """Map a row to one of `STATES`, or null if an outstanding loan has no known status."""
    terminal_state = F.when(F.col("realized_loss") > 0, "loss").otherwise("paid")
    state = F.when(F.col("ending_balance") == 0, terminal_state)
    for status, state_name in _STATUS_TO_STATE.items():
        state = state.when(F.col("payment_status") == status, state_name)
    return state


def compute_roll_rates(months: DataFrame, properties: DataFrame) -> DataFrame:
    """Count state transitions between consecutive months, by the earlier month's property type.

    Transitions are computed before the property join, while rows are still partitioned by loan.
    """
    transitions = (
        months.withColumn("from_state", payment_state())
        .select(
            "report_id",
            "from_state",
            adjacent_month_value("from_state", 1).alias("to_state"),
        )
        .filter(~F.col("from_state").isin("paid", "loss") & F.isnotnull("to_state"))
    )
    from_state_total = F.sum("moves").over(
        Window.partitionBy("property_type", "from_state")
    )
    return (
        with_properties(transitions, properties)
        .groupBy("property_type", "from_state", "to_state")
        .agg(F.count("*").alias("moves"))
        .withColumn("move_share", F.col("moves") / from_state_total)
    )


def _multiply_matrices(left: Column, right: Column) -> Column:
    """Multiply two square matrices stored as arrays of rows."""
    indices = F.sequence(F.lit(0), F.size(left) - 1)

    def dot_product(row: Column, j: Column) -> Column:
        return F.aggregate(
            indices, F.lit(0.0), lambda acc, k: acc + row[k] * right[k][j]
        )

    return F.transform(
        left, lambda row: F.transform(indices, lambda j: dot_product(row, j))
    )


def compute_lifetime_loss_probabilities(roll_rates: DataFrame) -> DataFrame:
    """Compute 12-month and lifetime loss probabilities from a Markov chain per property type.

    States with no outgoing transitions are absorbing. Uses matrix powers because solving the
    linear system would need a special case for states that cannot reach an absorbing state.
    """
    states = F.lit(list(STATES))
    transition = F.struct(F.array("from_state", "to_state"), "move_share")
    chains = roll_rates.groupBy("property_type").agg(
        F.map_from_entries(F.collect_list(transition)).alias("shares"),
        F.collect_set("from_state").alias("origins"),
    )

    def transition_prob(src: Column, dst: Column) -> Column:
        is_absorbing = (src == dst) & ~F.array_contains("origins", src)
        return F.coalesce(
            F.try_element_at("shares", F.array(src, dst)), is_absorbing.cast("double")
        )

    def iterate(num_steps: int, step: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), num_steps), "month", lambda acc, _: step(acc)
        )

    matrix = F.transform(
        states, lambda src: F.transform(states, lambda dst: transition_prob(src, dst))
    )
    horizons = chains.withColumn("month", matrix).withColumns(
        {
            "year": iterate(11, lambda acc: _multiply_matrices(acc, F.col("month"))),
            "ever": iterate(
                _NUM_MATRIX_SQUARINGS, lambda acc: _multiply_matrices(acc, acc)
            ),
        }
    )
    loss_idx = STATES.index("loss")
    paid_idx = STATES.index("paid")
    # Clamp only to correct floating-point rounding error.
    lifetime_loss_prob = F.least(F.col("ever")[loss_idx], F.lit(1.0))
    matrix_rows = F.arrays_zip(states.alias("from_state"), "year", "ever")
    return (
        horizons.select("property_type", "origins", F.inline(matrix_rows))
        .filter(F.array_contains("origins", F.col("from_state")))
        .select(
            "property_type",
            "from_state",
            F.least(F.col("year")[loss_idx], lifetime_loss_prob).alias("loss_in_year"),
            lifetime_loss_prob.alias("loss_ever"),
            F.least(F.col("ever")[paid_idx], 1 - lifetime_loss_prob).alias("paid_ever"),
        )
    )


def find_delinquency_spells(months: DataFrame) -> DataFrame:
    """Return each run of consecutive delinquent months and its outcome: closed, cured or unknown."""
    # Gaps and islands: month number minus row number over delinquent rows is constant in a spell.
    spell_id = month_number("report_month") - F.row_number().over(loan_history_window())
    outcome = (
        F.when(F.col("ending_balance") == 0, "closed")
        .when(
            adjacent_month_value("payment_status", 1).isin(*rules.PERFORMING_STATUSES),
            "cured",
        )
        .otherwise("unknown")
    )
    return (
        months.withColumn("ending", outcome)
        .filter("is_delinquent")
        .withColumn("spell", spell_id)
        .groupBy("loan_id", "spell")
        .agg(
            F.min("report_month").alias("start_month"),
            F.max("report_month").alias("end_month"),
            F.count("*").alias("spell_months"),
            F.max("payment_status").alias("worst_status"),
            F.min_by("ending_balance", "report_month").alias("start_balance"),
            F.max_by("ending", "report_month").alias("ended_by"),
        )
        .drop("spell")
    )

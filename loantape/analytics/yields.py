"""Realized yield of each loan over its reported history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.analytics.monthly import loan_history_window
from loantape.functions.dates import month_number

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-12


def _amount_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0.0))


def _build_cash_flows(monthly_df: DataFrame) -> DataFrame:
    """Build each loan's monthly cash inflows, assuming a purchase at its first reported balance.

    Delinquent months have no scheduled payment. The final month settles the loan at the previous
    month's balance, net of any realized loss.
    """
    loan_window = loan_history_window()
    is_last = F.lead("report_month").over(loan_window).isNull()
    settlement = F.lag("ending_balance").over(loan_window) - _amount_or_zero(
        "realized_loss"
    )
    principal = F.when(is_last, settlement).otherwise(
        _amount_or_zero("prepaid_principal")
    )
    payment = F.when(F.col("is_delinquent"), 0.0).otherwise(
        _amount_or_zero("scheduled_payment")
    )
    month = month_number("report_month")
    months_held = month - F.first(month).over(loan_window)
    return (
        monthly_df.filter(F.isnotnull("ending_balance"))
        .select(
            "loan_id",
            F.first("ending_balance").over(loan_window).alias("outlay"),
            (months_held / 12).alias("years"),
            F.greatest(payment + principal, F.lit(0.0)).alias("inflow"),
        )
        .filter((F.col("outlay") > 0) & (F.col("years") > 0))
    )


def _solve_log_return(cash_flows: Column) -> Column:
    """Solve for the continuously compounded IRR of an array of (`years`, `log_share`) cash flows.

    The root is the rate at which their present value is 1. The log present value is convex and
    decreasing in the rate, so Newton's method converges from below without overshooting. The
    initial guess is the highest rate at which any single cash flow has a present value of 1, which
    is a lower bound on the root and prevents overflow. The query fails if the rate has not
    converged within `_MAX_NEWTON_STEPS` iterations.
    """

    def newton_update(rate: Column) -> Column:
        def accumulate(acc: Column, cash_flow: Column) -> Column:
            present_value = F.exp(cash_flow["log_share"] - rate * cash_flow["years"])
            return F.array(
                acc[0] + present_value, acc[1] + present_value * cash_flow["years"]
            )

        return F.aggregate(
            cash_flows,
            F.array(F.lit(0.0), F.lit(0.0)),
            accumulate,
            lambda acc: F.array(rate + F.log(acc[0]) * acc[0] / acc[1], rate),
        )

    def is_unconverged(estimates: Column) -> Column:
        tolerance = _TOLERANCE * F.greatest(F.abs(estimates[0]), F.lit(1.0))
        return estimates[1].isNull() | (F.abs(estimates[0] - estimates[1]) >= tolerance)

    def iterate(estimates: Column, _: Column) -> Column:
        return F.when(is_unconverged(estimates), newton_update(estimates[0])).otherwise(
            estimates
        )

    def require_convergence(estimates: Column) -> Column:
        error = F.raise_error(
            F.format_string("The yield of %s did not settle.", "loan_id")
        )
        return F.when(is_unconverged(estimates), error).otherwise(estimates[0])

    initial_rate = F.array_max(
        F.transform(cash_flows, lambda flow: flow["log_share"] / flow["years"])
    )
    iterations = F.array_repeat(F.lit(0), _MAX_NEWTON_STEPS)
    return F.aggregate(
        iterations, F.array(initial_rate, F.lit(None)), iterate, require_convergence
    )


def compute_realized_yields(monthly_df: DataFrame) -> DataFrame:
    """Compute each loan's realized yield as an annual growth factor (1 + IRR) on its first balance.

    A factor of 1.05 is a 5% return. The factor is null if the loan has no inflows.
    """
    cash_flow = F.struct(
        "years", F.log(F.col("inflow") / F.col("outlay")).alias("log_share")
    )
    loans_df = (
        _build_cash_flows(monthly_df)
        .groupBy("loan_id", "outlay")
        .agg(
            F.sum("inflow").alias("total_inflow"),
            # The list is bounded: at most one cash flow per calendar month.
            F.collect_list(F.when(F.col("inflow") > 0, cash_flow)).alias("flows"),
        )
    )
    growth_factor = F.when(
        F.col("total_inflow") > 0, F.exp(_solve_log_return(F.col("flows")))
    )
    return loans_df.withColumn("yearly_factor", growth_factor).drop("flows")

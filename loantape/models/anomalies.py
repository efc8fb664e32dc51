"""Rank likely reporting errors that the rule-based quality checks miss.

Baselines are estimated from the panel itself, per property type, using quantiles so that they are
robust to the errors. There are three checks:

- `spike`: a metric deviates from both the loan's previous and next report. Persistent changes,
  such as a new appraisal, are not flagged. The scale is the typical change in that metric.
- `peers`: a metric, normalized by loan size, is far from that of similar loans. This catches
  persistent errors, such as occupancy reported as a percentage.
- `status`: the payment status transition from the previous month is rare.

Scores are surprisals on a common log scale: the reported value is about e^score times less likely
than the expected one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.analytics.monthly import loan_history_window, adjacent_month_value
from loantape.functions.numbers import clamp, positive
from loantape.operators.barrier import select_with_barrier
from loantape.operators.skew import join_hot_keys
from loantape.session import run_concurrently
from loantape.sources.ordered import add_row_number
from loantape.sources.scratch import materialize

_REPORT_COLUMNS = ["loan_id", "report_month", "report_id", "cik"]
_RATIO_FIELDS = ("interest_rate", "occupancy")
_AMOUNT_FIELDS = ("ending_balance", "scheduled_payment", "valuation")

# Floor the scale at 1%, even for a metric that never changes.
_MIN_SCALE = 0.01


def _relative_distance(value: Column, expected: Column) -> Column:
    """Return the absolute difference relative to the smaller magnitude; 100 if one value is 0."""
    magnitudes = F.abs(value), F.abs(expected)
    denominator = F.greatest(F.least(*magnitudes), F.greatest(*magnitudes) / 100)
    return F.try_divide(F.abs(value - expected), denominator)


def _cauchy_surprisal(distance: Column, scale_column: str) -> Column:
    """Return the surprisal under a Cauchy distribution, whose heavy tails suit financial data."""
    return F.log1p(F.pow(distance / F.greatest(scale_column, F.lit(_MIN_SCALE)), 2))


def _format_number(number: Column) -> Column:
    return F.call_function("format_number", number, F.lit("0.######"))


def _add_adjacent_months(loan_months_df: DataFrame) -> DataFrame:
    """Return open loan-months with their previous and next metrics and the prior month's status."""
    loan_window = loan_history_window()
    metric_names = (*_AMOUNT_FIELDS, *_RATIO_FIELDS, "noi")
    is_closing = (F.col("ending_balance") == 0) & F.lead("report_month").over(
        loan_window
    ).isNull()
    return loan_months_df.select(
        *_REPORT_COLUMNS,
        *("property_type", "original_amount", "payment_status", *metric_names),
        adjacent_month_value("payment_status", -1).alias("status_before"),
        *(
            F.lag(name, 1).over(loan_window).alias(f"{name}_before")
            for name in metric_names
        ),
        *(
            F.lead(name, 1).over(loan_window).alias(f"{name}_after")
            for name in metric_names
        ),
        is_closing.eqNullSafe(True).alias("is_closing"),
    ).filter(~F.col("is_closing"))


def _unpivot_metrics(context_df: DataFrame) -> DataFrame:
    """Unpivot to one row per reported metric. `unit` normalizes across loans; NOI has none."""
    units = {name: positive("original_amount") for name in _AMOUNT_FIELDS}
    units |= {name: F.lit(1.0) for name in _RATIO_FIELDS} | {"noi": F.lit(None)}
    metric_structs = (
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("value"),
            *(
                F.col(f"{name}_{suffix}").alias(suffix)
                for suffix in ("before", "after")
            ),
            unit.alias("unit"),
        )
        for name, unit in units.items()
    )
    metrics_df = context_df.select(
        *_REPORT_COLUMNS, "property_type", F.inline(F.array(*metric_structs))
    )
    return metrics_df.filter(F.isnotnull("value"))


def _compute_metric_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute the median level, spread and lower-quartile change per property type and field."""
    value = F.col("value")
    quantiles = F.percentile_approx(value / F.col("unit"), [0.15, 0.5, 0.85], 1000)
    relative_change = F.when(
        value != F.col("before"), _relative_distance(value, F.col("before"))
    )
    return metrics_df.groupBy("property_type", "field").agg(
        quantiles[1].alias("usual_level"),
        _relative_distance(quantiles[0], quantiles[2]).alias("usual_spread"),
        F.percentile_approx(relative_change, 0.25, 1000).alias("usual_change"),
    )


def _score_metrics(metrics_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Score each metric with the higher of its `spike` and `peers` scores."""
    value = F.col("value")
    clamped_value = clamp(
        value, F.least("before", "after"), F.greatest("before", "after")
    )
    expected_df = join_hot_keys(
        metrics_df, baselines_df, ["property_type", "field"]
    ).withColumns(
        {
            "by_history": F.when(
                F.isnotnull("before") & F.isnotnull("after"), clamped_value
            ),
            "by_peers": F.col("usual_level") * F.col("unit"),
        }
    )
    scored_df = select_with_barrier(
        expected_df,
        expected_df.columns,
        spike=_cauchy_surprisal(
            _relative_distance(value, F.col("by_history")), "usual_change"
        ),
        peers=_cauchy_surprisal(
            _relative_distance(value, F.col("by_peers")), "usual_spread"
        ),
    )
    score = F.greatest("spike", "peers")
    is_spike = score == F.col("spike")
    expected = F.when(is_spike, F.col("by_history")).otherwise(F.col("by_peers"))
    return scored_df.select(
        *_REPORT_COLUMNS,
        "field",
        _format_number(value).alias("reported"),
        score.alias("score"),
        F.when(is_spike, "spike").otherwise("peers").alias("check"),
        _format_number(expected).alias("expected"),
    )


def _compute_transition_baselines(context_df: DataFrame) -> DataFrame:
    """Compute the surprisal of each status transition and the most frequent next status."""
    prior_status_window = Window.partitionBy("status_before")
    most_frequent = F.max(F.struct("count", "payment_status")).over(prior_status_window)
    return (
        context_df.dropna(subset=["status_before", "payment_status"])
        .groupBy("status_before", "payment_status")
        .count()
        .select(
            "status_before",
            "payment_status",
            F.log(F.sum("count").over(prior_status_window) / F.col("count")).alias(
                "score"
            ),
            most_frequent["payment_status"].alias("expected"),
        )
    )


def rank_anomalies(loan_months_df: DataFrame, min_score: float = 6.0) -> DataFrame:
    """Return metrics and statuses scoring at least `min_score`, ranked by descending score."""
    context_df = materialize(_add_adjacent_months(loan_months_df), "report-context")
    metrics_df = _unpivot_metrics(context_df)
    metric_baselines_df, transition_baselines_df = run_concurrently(
        loan_months_df.sparkSession,
        lambda: materialize(_compute_metric_baselines(metrics_df), "figure-norms"),
        lambda: materialize(_compute_transition_baselines(context_df), "status-norms"),
    )
    status_scores_df = context_df.join(
        transition_baselines_df, ["status_before", "payment_status"]
    ).select(
        *_REPORT_COLUMNS,
        F.lit("payment_status").alias("field"),
        F.col("payment_status").alias("reported"),
        "score",
        F.lit("status").alias("check"),
        "expected",
    )
    findings_df = _score_metrics(metrics_df, metric_baselines_df).unionByName(
        status_scores_df
    )
    findings_df = materialize(
        findings_df.filter(F.col("score") >= min_score), "anomalies"
    )
    ranked_df = add_row_number(
        findings_df, [], [F.desc("score"), "report_id", "field"], "rank"
    )
    return ranked_df.select(
        "rank", *_REPORT_COLUMNS, "field", "check", "reported", "expected", "score"
    )

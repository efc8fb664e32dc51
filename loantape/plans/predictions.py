"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from loantape.models import anomalies, deal_names, default_risk, segments, valuation
from loantape.operators.index import is_asset_entry
from loantape.plans.inputs import Inputs
from loantape.sources.tables import read_table


def default_risk_model(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict the 12-month probability of 90-day delinquency per performing loan month in `year`."""
    return default_risk.predict_defaults(Inputs(spark, data_dir).property_months, year)


def deal_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each asset report filer is a CMBS filer, using only its name."""
    inputs = Inputs(spark, data_dir)
    labeled_names = deal_names.labeled_names(
        inputs.entries.filter(is_asset_entry()), inputs.archive
    )
    return deal_names.classify_names(labeled_names)


def valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's first appraisal with the value predicted from other properties."""
    return valuation.predict_valuations(read_table(spark, data_dir, "property_reports"))


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each property to a peer segment by size, rent level, cost ratio and occupancy."""
    properties = read_table(spark, data_dir, "property_reports")
    return segments.segment_properties(segments.property_profiles(properties))


def report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely reporting errors in the cleaned panel, with the expected value for each."""
    return anomalies.rank_anomalies(Inputs(spark, data_dir).property_months)

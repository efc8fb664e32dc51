"""Queries for the properties that secure the loans."""

from pyspark.sql import DataFrame, SparkSession

from loantape.analytics import collateral, properties, similarity
from loantape.plans.inputs import Inputs
from loantape.sources.tables import read_table


def noi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's annual net operating income (NOI) growth with its peer median."""
    return properties.noi_growth(Inputs(spark, data_dir).clean_properties)


def approx_distinct_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buildings by state and year, with totals."""
    return properties.estimate_distinct_buildings(
        read_table(spark, data_dir, "property_reports")
    )


def frequent_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants that are the largest tenant in at least 0.5% of all tenancies."""
    return properties.find_frequent_tenants(
        read_table(spark, data_dir, "property_reports")
    )


def shared_collateral_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group properties that refer to the same building, across all trusts, to avoid double counting."""
    return collateral.find_shared_collateral_groups(
        read_table(spark, data_dir, "property_reports")
    )


def building_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly combined debt and loan-to-value for each building securing multiple loans."""
    property_months = Inputs(spark, data_dir).property_months
    return collateral.compute_building_leverage(
        property_months, shared_collateral_groups(spark, data_dir)
    )


def similar_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of properties in different trusts by fuzzy matching on name and address."""
    return similarity.find_similar_properties(
        read_table(spark, data_dir, "property_reports")
    )

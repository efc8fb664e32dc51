"""Identify buildings that secure multiple loans, to avoid double-counting collateral."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.analytics.monthly import filter_outstanding_loans
from loantape.functions.numbers import positive
from loantape.functions.text import letters_and_digits
from loantape.operators.components import connected_components_by_key
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize


def find_shared_collateral_groups(properties: DataFrame) -> DataFrame:
    """Group properties into connected components by matching address or name within a zip code."""
    zip5 = F.substring("zip_code", 1, 5).alias("zip")
    variants = properties.select(
        "property_id", "cik", zip5, "street_address", "property_name"
    )
    variants = materialize(variants.distinct(), "property-spellings")
    match_keys = (
        F.struct(
            "zip", F.lit(field).alias("field"), letters_and_digits(field).alias("text")
        )
        for field in ("street_address", "property_name")
    )
    edges = variants.select(
        "property_id", F.explode(F.array(*match_keys)).alias("key")
    ).filter((F.col("key.zip") != "") & (F.col("key.text") != ""))
    components = connected_components_by_key(edges, "property_id", "key")
    group_members = join_hot_keys(variants, components, "property_id", "left").select(
        "property_id", "cik", F.coalesce("root", "property_id").alias("group_id")
    )
    group_stats = group_members.groupBy("group_id").agg(
        F.count_distinct("property_id").alias("group_size"),
        F.count_distinct("cik").alias("group_trusts"),
    )
    return join_hot_keys(group_members.drop("cik").distinct(), group_stats, "group_id")


def compute_building_leverage(months: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute monthly debt and LTV for each building that secures multiple outstanding loans.

    A large loan is often split across trusts, so the LTV of each piece understates the building's
    leverage. Uses the highest valuation reported by any piece that month.
    """
    shared_loans = groups.filter(F.col("group_size") > 1).withColumnRenamed(
        "property_id", "loan_id"
    )
    balance = F.col("ending_balance")
    valuation = F.max(positive("valuation"))
    return (
        filter_outstanding_loans(months)
        .join(shared_loans, "loan_id")
        .groupBy("group_id", "report_month")
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("cik").alias("trusts"),
            F.sum(balance).alias("balance"),
            valuation.alias("valuation"),
            (F.max(balance) / valuation).alias("largest_loan_to_value"),
            (F.sum(balance) / valuation).alias("combined_loan_to_value"),
        )
        .filter(F.col("loans") > 1)
    )

"""Property analytics: income growth, distinct building counts and frequent tenants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.analytics.exposure import grain
from loantape.functions.numbers import finite_or_null, positive
from loantape.operators.medians import exact_median
from loantape.operators.skew import first_per_key, join_hot_keys, last_per_key
from loantape.sources.scratch import materialize


def get_latest_reports(properties: DataFrame) -> DataFrame:
    """Return the most recently filed row for each property."""
    return last_per_key(properties, ["property_id"], ["date_filed", "report_id"])


def get_first_reports(properties: DataFrame) -> DataFrame:
    """Return the earliest filed row for each property."""
    return first_per_key(properties, ["property_id"], ["date_filed", "report_id"])


def noi_growth(properties: DataFrame) -> DataFrame:
    """Compute each property's annual net operating income, its growth and peer median growth."""
    noi_reports = properties.filter(
        F.isnotnull("financials_end") & finite_or_null("noi").isNotNull()
    )
    statements = last_per_key(
        noi_reports.withColumn("financial_year", F.year("financials_end")),
        ["property_id", "financial_year"],
        ["financials_end", "date_filed", "report_id"],
    )
    prior_year = (
        Window.partitionBy("property_id").orderBy("financial_year").rangeBetween(-1, -1)
    )
    growth = (
        statements.select("property_id", "financial_year", "property_type", "noi")
        .withColumn("prior_noi", F.max("noi").over(prior_year))
        .withColumn("noi_ratio", F.col("noi") / positive("prior_noi"))
    )
    growth = materialize(growth, "noi-growth")
    peer_cols = ["property_type", "financial_year"]
    medians = materialize(
        exact_median(growth, peer_cols, "noi_ratio", "peer_ratio"), "peer-medians"
    )
    return join_hot_keys(growth, medians, peer_cols, "left")


def estimate_distinct_buildings(
    properties: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate the number of distinct addresses by state and filing year, with subtotals.

    Builds one HyperLogLog sketch per state and year, with under 1% error at the default size.
    Subtotals merge the sketches, which avoids both double-counting and a second pass over the data.
    """
    address_hash = F.xxhash64(F.upper("street_address"), F.substring("zip_code", 1, 5))
    sketches = (
        properties.dropna(subset=["street_address", "zip_code"])
        .groupBy(
            F.upper("state_code").alias("state_code"),
            F.year("date_filed").alias("filed_year"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(address_hash, lg_config_k).alias("sketch"),
        )
    )
    return (
        sketches.cube("state_code", "filed_year")
        .agg(
            grain(["state_year", "state", "year", "total"]),
            F.sum("rows").alias("report_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buildings"),
        )
        .select("grain", "state_code", "filed_year", "report_rows", "buildings")
    )


def find_frequent_tenants(properties: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts for tenants with at least `min_share` of all largest-tenant positions."""
    tenant_counts = (
        properties.select(
            "property_id", F.upper(F.trim("largest_tenant")).alias("tenant")
        )
        .filter(F.col("tenant") != "")
        .distinct()
        .groupBy("tenant")
        .agg(F.count("*").alias("properties"))
    )
    total_tenancies = tenant_counts.agg(F.sum("properties")).scalar()
    return tenant_counts.filter(F.col("properties") / total_tenancies >= min_share)

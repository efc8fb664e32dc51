"""Build and analyze the graph of filers that file jointly.

A trust files jointly with its single depositor, and a depositor with each of its trusts. A filer
with several partners is therefore classified as a depositor, whose filings duplicate its trusts'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.operators.components import connected_components_by_key
from loantape.operators.pairs import generate_member_pairs, tiled_join
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize

# In circles (co-filer groups) larger than this, partners are counted without enumerating pairs.
LARGE_CIRCLE = 32


def _set_fingerprint(member_col: str) -> list[Column]:
    """Return aggregates that form an order-independent 128-bit hash of a set of distinct members."""
    return [
        F.bit_xor(F.xxhash64(F.lit(seed), member_col)).alias(f"half_{seed}")
        for seed in (0, 1)
    ]


def joint_filings(entries: DataFrame) -> DataFrame:
    """Return the distinct `accession` and `cik` pairs of joint filings, with their filer count."""
    filers = entries.select("accession", "cik").distinct()
    filer_counts = filers.groupBy("accession").agg(F.count("cik").alias("filers"))
    return join_hot_keys(filers, filer_counts.filter(F.col("filers") > 1), "accession")


def filing_circles(entries: DataFrame) -> DataFrame:
    """Return the members of each circle, a distinct group of two or more filers that file jointly.

    Columns: `circle`, `cik`, and the circle's number of `filers` and `filings`. The same circle
    files every month, so this table is much smaller than the index. Circles are deduplicated by a
    128-bit fingerprint of their members, which avoids collecting the members into a list.
    """
    filers = entries.select("accession", "cik").distinct()
    circles = (
        filers.groupBy("accession")
        .agg(F.count("*").alias("filers"), *_set_fingerprint("cik"))
        .filter(F.col("filers") > 1)
        .groupBy("filers", "half_0", "half_1")
        .agg(F.min("accession").alias("accession"), F.count("*").alias("filings"))
    )
    members = join_hot_keys(filers, circles, "accession").withColumnRenamed(
        "accession", "circle"
    )
    return materialize(
        members.select("circle", "cik", "filers", "filings"), "filing-circles"
    )


def depositors(circles: DataFrame) -> DataFrame:
    """Return filers with multiple partners: those in several circles, or in one of three or more."""
    partner_totals = circles.groupBy("cik").agg(
        F.sum(F.col("filers") - 1).alias("partner_seats")
    )
    return partner_totals.filter(F.col("partner_seats") > 1).select("cik")


def build_cofiling_edges(circles: DataFrame) -> DataFrame:
    """Return one edge per pair of co-filers, lower CIK first, with their joint filing count."""
    return (
        generate_member_pairs(circles, "circle", "cik", "filers")
        .groupBy("cik", "other_cik")
        .agg(F.sum("filings").alias("joint_filings"))
    )


def partner_counts(circles: DataFrame) -> DataFrame:
    """Compute `num_edges`, the exact number of distinct partners, for each filer that has any.

    Filers that belong to the same large circles form a cohort and share their partners there. Those
    are counted once per cohort, by summing the sizes of the cohorts it shares a circle with. Pairs
    are enumerated only for small circles, excluding those already counted through a large circle.
    """
    is_large = F.col("filers") > LARGE_CIRCLE
    large_circles = circles.filter(is_large)
    small_circles = circles.filter(~is_large).select("circle", "cik")
    cohorts = large_circles.groupBy("cik").agg(
        F.struct(*_set_fingerprint("circle")).alias("cohort")
    )
    cohorts = materialize(cohorts, "cohorts")
    cohort_pairs = materialize(
        _find_cohort_pairs(large_circles, cohorts), "cohort-meetings"
    )
    cohort_degrees = cohort_pairs.groupBy("cohort").agg(
        (F.sum("other_members") - 1).alias("partners")
    )
    small_circle_edges = (
        small_circles.join(small_circles.toDF("circle", "other_cik"), "circle")
        .filter(F.col("cik") != F.col("other_cik"))
        .select("cik", "other_cik")
        .distinct()
        .transform(join_hot_keys, cohorts, "cik", "left")
        .transform(
            join_hot_keys,
            cohorts.toDF("other_cik", "other_cohort"),
            "other_cik",
            "left",
        )
        .join(cohort_pairs, ["cohort", "other_cohort"], "left_anti")
    )
    return (
        join_hot_keys(cohorts, cohort_degrees, "cohort")
        .select("cik", "partners")
        .union(small_circle_edges.select("cik", F.lit(1)))
        .groupBy("cik")
        .agg(F.sum("partners").alias("num_edges"))
    )


def _find_cohort_pairs(circles: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Pair each `cohort` with every `other_cohort` in its circles (itself included) and its size."""
    # All members of a cohort belong to the same circles, so one representative is enough.
    representatives = cohorts.groupBy("cohort").agg(
        F.min("cik").alias("cik"), F.count("*").alias("members")
    )
    memberships = join_hot_keys(circles, representatives, "cik")
    cohort_counts = memberships.groupBy("circle").agg(
        *(F.count("*").alias(n) for n in ("size", "other_size"))
    )
    memberships = join_hot_keys(memberships, cohort_counts, "circle")
    shared_columns = ["circle", "size", "other_size"]
    right = memberships.select(
        *shared_columns, *(F.col(n).alias(f"other_{n}") for n in ("cohort", "members"))
    )
    pairs = tiled_join(
        memberships.select(*shared_columns, "cohort"),
        right,
        ["circle"],
        "cohort",
        "size",
    )
    return pairs.drop("circle").distinct()


def find_suspect_depositors(circles: DataFrame) -> DataFrame:
    """Find filers classified as depositors that have a higher-degree partner in every circle.

    A trust that changes its depositor, or also files with a sponsor, has two partners and is dropped
    with all its loans. A true depositor has the highest degree in its circles.
    """
    members = join_hot_keys(
        circles, materialize(partner_counts(circles), "partner-counts"), "cik"
    )
    max_degrees = members.groupBy("circle").agg(F.max("num_edges").alias("hub_edges"))
    return (
        join_hot_keys(members.filter(F.col("num_edges") > 1), max_degrees, "circle")
        .groupBy("cik", "num_edges")
        .agg(
            F.min("hub_edges").alias("hub_edges"),
            F.sum("filings").alias("joint_filings"),
        )
        .filter(F.col("num_edges") < F.col("hub_edges"))
    )


def group_filer_families(filers: DataFrame, circles: DataFrame) -> DataFrame:
    """Group filers into connected components of the co-filing graph; `family_id` is the lowest CIK."""
    depositor_flags = depositors(circles).withColumn("is_depositor", F.lit(True))
    members = (
        filers.select("cik")
        .join(connected_components_by_key(circles, "cik", "circle"), "cik", "left")
        .select("cik", F.coalesce("root", "cik").alias("family_id"))
    )
    families = (
        members.join(depositor_flags, "cik", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            F.count("is_depositor").alias("family_depositors"),
        )
    )
    return join_hot_keys(members, families, "family_id")

"""Entity resolution for a loan's properties across filings.

Two listings of a loan refer to the same property if they match on name or address, directly or
transitively. A property therefore keeps its identity through a rename, a change in address
spelling, or a month with neither value, as long as name and address do not change at the same time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.text import letters_and_digits
from loantape.operators.components import connected_components_from_edges
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize

_LOAN_KEY = ["cik", "loan_id"]
_LISTING_POSITION = ["entry_no", "listing_pos"]
_MATCH_FIELDS = ("propertyName", "propertyAddress")


def match_properties(loans: DataFrame) -> DataFrame:
    """Explode consolidated loans into one row per listing, with `listing_pos` and `property_no`.

    Each loan's properties are numbered from 1 in order of first appearance. Placeholders and values
    shared by multiple listings in one filing are not used as match keys. Listings without a usable
    match key get a null `property_no`.
    """
    listings = (
        loans.select(*_LOAN_KEY, "entry_no", "accession", F.posexplode("listings"))
        .withColumn("listing_pos", F.col("pos") + 1)
        .select("cik", "entry_no", "accession", "loan_id", "listing_pos", "col.*")
    )
    numbered_listings = listings.join(
        _assign_property_numbers(listings), [*_LOAN_KEY, *_LISTING_POSITION], "left"
    )
    return numbered_listings.select(
        *listings.columns[:5], "property_no", *listings.columns[5:]
    )


def _build_match_key(field: str) -> Column:
    return F.struct(
        F.lit(field).alias("field"), letters_and_digits(field).alias("text")
    )


def _assign_property_numbers(listings: DataFrame) -> DataFrame:
    listing_keys = listings.select(
        *_LOAN_KEY,
        *_LISTING_POSITION,
        F.inline(F.array(*map(_build_match_key, _MATCH_FIELDS)))
    ).filter(~F.col("text").isin("", *rules.PROPERTY_PLACEHOLDERS))
    match_key_columns = [*_LOAN_KEY, "field", "text"]
    # Identify each match key by its first listing, so the graph has one node per spelling.
    unambiguous_keys = (
        listing_keys.groupBy(*match_key_columns, "entry_no")
        .agg(F.count("*").alias("listings"), F.min("listing_pos").alias("listing_pos"))
        .groupBy(*match_key_columns)
        .agg(
            F.max("listings").alias("listings"),
            F.min(F.struct(*_LOAN_KEY, *_LISTING_POSITION)).alias("first"),
        )
        .filter(F.col("listings") == 1)
    )
    listing_edges = materialize(
        join_hot_keys(listing_keys, unambiguous_keys, match_key_columns)
        .groupBy(*_LOAN_KEY, *_LISTING_POSITION)
        .agg(F.min("first").alias("first"), F.max("first").alias("other")),
        "listing-clues",
    )
    loan_window = Window.partitionBy("first.cik", "first.loan_id").orderBy(
        F.coalesce("root", "first")
    )
    components = connected_components_from_edges(
        listing_edges.select("first", "other").distinct(), "first", "other"
    )
    property_numbers = (
        listing_edges.select("first")
        .distinct()
        .join(components, "first", "left")
        .withColumn("property_no", F.dense_rank().over(loan_window))
    )
    return join_hot_keys(listing_edges, property_numbers, "first").select(
        *_LOAN_KEY, *_LISTING_POSITION, "property_no"
    )

"""Consolidate a filing's assets into loans, so that a multi-property loan is counted once.

A loan's `layout` describes how the filer reported it:

- plain, nested: a single asset that reports one property (plain) or several (nested);
- parent: asset `3`, the loan's primary record, and its parts `3-001`, `3-002`;
- parts: assets `3.1`, `3.2` without a parent; the first with loan terms is the primary record;
- separate: an independent loan that is numbered like a part, such as `2019-1` next to `2019-2`.
  These loans are detected by differing original amounts in any of their trust's filings.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.operators import assets
from loantape.operators.panels import PANEL_REPORT_COLUMNS, loan_id
from loantape.operators.skew import join_hot_keys
from loantape.sources.dictionary import SHEETS, DataDictionary
from loantape.sources.scratch import materialize

FILING_KEY = ["cik", "entry_no"]
FILING_METADATA_COLUMNS = ["accession", "trust_name", "form_type", "date_filed"]

_BASE_NUMBER_PATTERN = f"^([^{re.escape(rules.PART_SEPARATORS)}]*)"


def read_assets(submissions: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Explode each valid `body` into its numbered assets, with typed `terms` and `listings`.

    Numeric values are validated only for single-property loans. Elsewhere an unparseable value
    becomes null and is recorded in the `bad_values` of the terms or of its listing.
    """

    def to_typed_struct(sheet: str, parent: Column) -> Column:
        variables = assets.get_tag_variables(dictionary, sheet)
        bad_values = assets.find_invalid_numbers(parent, variables).alias("bad_values")
        return F.struct(*assets.cast_tags(parent, variables), bad_values)

    tags = F.col("tags")
    return (
        assets.validate_submissions(submissions, dictionary, SHEETS)
        .select(*submissions.drop("body").columns, F.inline("assets"))
        .filter(F.isnotnull("asset_number"))
        .withColumn("terms", to_typed_struct("loan", tags))
        .withColumn(
            "listings",
            F.transform(
                tags["property"], lambda prop: to_typed_struct("property", prop)
            ),
        )
        .drop("tags")
    )


def consolidate_loans(records: DataFrame) -> DataFrame:
    """Return one row per filing and loan.

    `records` is materialized `read_assets` output with `FILING_KEY` and `FILING_METADATA_COLUMNS`.

    `asset_pos`, `is_kept`, `stated_count` and `terms` come from the loan's primary record.
    `listings` holds the properties of its parts, falling back to those of the primary record.
    Assets with the same number are deduplicated, keeping the last. No group exceeds one filing.
    """
    is_part = F.col("is_part")
    stem_window = Window.partitionBy(*FILING_KEY, "stem")
    has_parts, has_parent = (
        F.bool_or(flag).over(stem_window) for flag in (is_part, ~is_part)
    )
    first_loan_pos = F.min(F.when(F.col("is_loan"), F.col("asset_pos"))).over(
        stem_window
    )
    layout = (
        F.when(has_parts & has_parent, "parent")
        .when(is_part & F.isnull("amounts_differ"), "parts")
        .when(is_part, "separate")
        .when(F.col("property_count") > 1, "nested")
        .otherwise("plain")
    )
    is_primary = (
        F.when(F.col("layout") == "parent", ~is_part)
        .when(F.col("layout") == "parts", F.col("asset_pos") == F.col("first_loan"))
        .otherwise(F.col("is_loan"))
    )
    loan_number = F.when(
        F.col("layout") == "separate", F.col("asset_number")
    ).otherwise(F.col("stem"))
    stated_count = F.col("property_count").alias("stated_count")
    loan_fields = F.struct(
        *FILING_METADATA_COLUMNS,
        "layout",
        "asset_pos",
        "is_kept",
        stated_count,
        "terms",
        "listings",
    )
    parts = F.sort_array(
        F.collect_list(F.when(is_part, F.struct("asset_pos", "listings")))
    )
    fallback_listings = F.when(F.size("of_parts") == 0, F.col("listings"))
    return (
        _deduplicate_assets(records)
        # Join on the first window's partition key to avoid reshuffling the full records.
        .join(_find_unrelated_part_groups(records), [*FILING_KEY, "stem"], "left")
        .withColumns({"layout": layout, "first_loan": first_loan_pos})
        .groupBy(*FILING_KEY, "stem", loan_number.alias("number"))
        .agg(
            F.first(F.when(is_primary, loan_fields), ignorenulls=True).alias("head"),
            F.flatten(F.array_compact(parts["listings"])).alias("of_parts"),
        )
        .filter(F.isnotnull("head"))
        .select(
            *FILING_KEY, loan_id("cik", "number").alias("loan_id"), "head.*", "of_parts"
        )
        .withColumn("listings", F.coalesce(fallback_listings, "of_parts"))
        .withColumn("listed_count", F.size("listings").cast("bigint"))
        .drop("of_parts")
    )


def _deduplicate_assets(records: DataFrame) -> DataFrame:
    """Keep the last asset per filing and number, adding `stem`, the number without part suffix."""
    with_stem = records.withColumn(
        "stem", F.regexp_extract("asset_number", _BASE_NUMBER_PATTERN, 1)
    )
    window = Window.partitionBy(*FILING_KEY, "stem").orderBy(
        "asset_number", "asset_pos"
    )
    return (
        with_stem.withColumn("next_number", F.lead("asset_number").over(window))
        .filter(~F.equal_null("asset_number", "next_number"))
        .withColumn("is_part", F.col("asset_number") != F.col("stem"))
    )


def _find_unrelated_part_groups(records: DataFrame) -> DataFrame:
    """Return each filing's stems whose parts differ in amount in any of the trust's filings."""
    amount = F.col("terms")[PANEL_REPORT_COLUMNS.amount].alias("amount")
    part_groups = materialize(
        _deduplicate_assets(
            records.select(*FILING_KEY, "asset_number", "asset_pos", amount)
        )
        .filter("is_part")
        .groupBy(*FILING_KEY, "stem")
        .agg((F.min("amount") != F.max("amount")).alias("amounts_differ")),
        "families",
    )
    unrelated_stems = (
        part_groups.filter("amounts_differ")
        .select("cik", "stem", "amounts_differ")
        .distinct()
    )
    return join_hot_keys(
        part_groups.drop("amounts_differ"), unrelated_stems, ["cik", "stem"]
    )

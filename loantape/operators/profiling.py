"""Profile the data lost during extraction: unparseable values, undeclared tags and dropped loans."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.dates import utc_date
from loantape.functions.xml import CHILD_NAMES_TAG, prune_child_elements
from loantape.operators import assets
from loantape.sources.dictionary import DataDictionary

_TAG_STATES = ("absent", "empty", "unreadable", "readable")


def profile_dictionary_conformance(
    submissions: DataFrame, dictionary: DataDictionary
) -> DataFrame:
    """Count how often each declared tag is absent, empty, unreadable or readable.

    Includes all single-property loans, even those in submissions that fail validation. A property's
    `assetNumber` is read from its parent loan.
    """
    declared_tags = [
        (sheet, v) for sheet in dictionary.sheets for v in dictionary.tags(sheet)
    ]
    tag_names = {
        sheet: [v.name for v in dictionary.tags(sheet)] for sheet in dictionary.sheets
    }
    loans = (
        assets.asset_records(
            submissions.select("body"), tag_names["loan"], tag_names["property"]
        )
        .filter("is_kept")
        .select(
            *(
                assets.get_sheet_tags(F.col("tags"), sheet).alias(sheet)
                for sheet in tag_names
            )
        )
    )

    def get_last_tag_text(sheet: str, name: str) -> Column:
        tag = F.col("loan" if name == "assetNumber" else sheet)[name]
        return F.try_element_at(tag, F.lit(-1)) if name in rules.CODE_LIST_TAGS else tag

    text = F.col("text")
    state = F.when(text.isNull(), "absent")
    for data_type, variable in {v.data_type: v for _, v in declared_tags}.items():
        positions = [
            pos for pos, (_, v) in enumerate(declared_tags) if v.data_type == data_type
        ]
        parse_state = F.when(variable.is_empty(text), "empty")
        parse_state = parse_state.when(
            variable.typed(text).isNull(), "unreadable"
        ).otherwise("readable")
        state = state.when(F.col("slot").isin(positions), parse_state)

    tag_texts = F.array(
        *(get_last_tag_text(sheet, variable.name) for sheet, variable in declared_tags)
    )
    state_counts = (
        loans.select(F.posexplode(tag_texts).alias("slot", "text"))
        .select("slot", state.alias("state"))
        .groupBy("slot")
        .agg(
            *(
                F.count_if(F.col("state") == name).alias(f"{name}_count")
                for name in _TAG_STATES
            )
        )
    )
    variable_rows = [
        {"slot": pos, "sheet": sheet, "variable_name": v.name, "data_type": v.data_type}
        for pos, (sheet, v) in enumerate(declared_tags)
    ]
    variables = submissions.sparkSession.createDataFrame(
        pa.Table.from_pylist(variable_rows)
    )
    return variables.join(state_counts, "slot", "left").drop("slot").fillna(0)


def find_undeclared_tags(
    submissions: DataFrame, dictionary: DataDictionary
) -> DataFrame:
    """Return the loan and property tags missing from the dictionary, with usage statistics."""
    declared_tags = {
        sheet: {v.name for v in variables}
        for sheet, variables in dictionary.sheets.items()
    }
    # Declared tags never appear in the result, so prune all but those needed to identify loans.
    body = prune_child_elements(F.col("body"), "property", declared_tags["property"])
    body = prune_child_elements(
        body, "assets", declared_tags["loan"] - {"property"}, rules.LOAN_MARKER_TAGS
    )
    pruned_submissions = submissions.filter(
        F.col("body").contains("<property")
    ).withColumn("body", body)
    loans = assets.asset_records(
        pruned_submissions, [CHILD_NAMES_TAG], [CHILD_NAMES_TAG]
    ).filter("is_loan")

    def filter_undeclared(sheet: str, tag_names: Column, *allowed_tags: str) -> Column:
        known_tags = [*allowed_tags, *sorted(declared_tags[sheet])]
        unknown_tags = F.filter(tag_names, lambda name: ~name.isin(known_tags))
        return F.struct(F.lit(sheet).alias("sheet"), unknown_tags.alias("names"))

    tags = F.col("tags")
    undeclared_by_sheet = F.array(
        filter_undeclared("loan", tags[CHILD_NAMES_TAG], "property"),
        filter_undeclared(
            "property", F.flatten(F.array_compact(tags["property"][CHILD_NAMES_TAG]))
        ),
    )
    filing_columns = ["accession", "sender_cik", "accepted_at"]
    return (
        loans.select(*filing_columns, F.inline(undeclared_by_sheet))
        .select(*filing_columns, "sheet", F.explode("names").alias("tag_name"))
        .groupBy("sheet", "tag_name", *filing_columns)
        .count()
        .groupBy("sheet", "tag_name")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("filings"),
            F.count_distinct("sender_cik").alias("senders"),
            utc_date(F.min("accepted_at")).alias("first_seen"),
            utc_date(F.max("accepted_at")).alias("last_seen"),
        )
    )


def compute_single_property_coverage(
    submissions: DataFrame, dictionary: DataDictionary
) -> DataFrame:
    """Count the loans kept and dropped by the single-property filter, per sender and year."""
    records = assets.validate_submissions(submissions, dictionary).select(
        "sender_cik",
        F.year(utc_date("accepted_at")).alias("accepted_year"),
        F.inline("assets"),
    )
    is_single_property = F.col("property_count") == 1
    return (
        records.groupBy("sender_cik", "accepted_year")
        .agg(
            F.count("*").alias("assets"),
            F.count_if("is_loan").alias("loans"),
            F.count_if("is_kept").alias("kept"),
            F.count_if(~is_single_property).alias("dropped_by_count"),
            F.count_if(is_single_property & ~F.col("is_kept")).alias(
                "dropped_by_number"
            ),
        )
        .filter(F.col("loans") > 0)
        .withColumn("kept_share", F.try_divide("kept", "loans"))
    )

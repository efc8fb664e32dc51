"""Parse submission text into asset records, then into typed loan and property rows.

Each submission stays a single row until it is validated. One invalid value rejects the whole
filing, and checking that within the row avoids a shuffle.
"""

import re
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loantape import rules
from loantape.functions import values, xml
from loantape.operators.barrier import select_with_barrier
from loantape.session import in_exact_case, is_case_sensitive
from loantape.sources.dictionary import SHEETS, DataDictionary, Variable

_REPEATABLE_TAGS = (*rules.CODE_LIST_TAGS, xml.CHILD_NAMES_TAG)
_PART_SEPARATOR = f"[{re.escape(rules.PART_SEPARATORS)}]"
# Asset-level errors that fail the whole filing, most severe first.
_ASSET_ERROR_REASONS = ("missing_asset_number", "bad_property_count", "bad_numeric")
_ERROR_LOCATION_FIELDS = {
    "asset_pos": "int",
    "sheet": "string",
    "tag_name": "string",
    "bad_value": "string",
}


def _build_tag_fields(tags: Iterable[str]) -> list[StructField]:
    """Declare every tag as a string, so `02` stays `02` and invalid numbers can be reported."""
    return [
        StructField(
            tag, ArrayType(StringType()) if tag in _REPEATABLE_TAGS else StringType()
        )
        for tag in dict.fromkeys(tags)
    ]


def _build_asset_schema(
    loan_tags: Sequence[str], property_tags: Sequence[str]
) -> StructType:
    properties_type = ArrayType(
        StructType(_build_tag_fields(property_tags or ["propertyName"]))
    )
    loan_fields = _build_tag_fields(
        ["assetNumber", *rules.LOAN_MARKER_TAGS, *loan_tags]
    )
    return StructType([*loan_fields, StructField("property", properties_type)])


def _build_asset_record(tags: Column, index: Column) -> Column:
    """Build the record for one `assets` element, flagging loans and single-property loans."""
    has_marker = reduce(or_, (tags[tag].isNotNull() for tag in rules.LOAN_MARKER_TAGS))
    is_loan = has_marker & tags["property"].isNotNull()
    asset_number = values.as_string(tags["assetNumber"])
    # A reported count takes precedence over the size of the property list, even if unparseable.
    reported_count = F.coalesce(*(tags[tag] for tag in rules.PROPERTY_COUNT_TAGS))
    count = F.when(reported_count.isNull(), F.size(tags["property"])).otherwise(
        values.as_int(reported_count)
    )
    is_kept = is_loan & (count == 1) & ~asset_number.rlike(_PART_SEPARATOR)
    return F.struct(
        (index + 1).alias("asset_pos"),
        asset_number.alias("asset_number"),
        is_loan.alias("is_loan"),
        F.when(is_loan, count).alias("property_count"),
        is_kept.eqNullSafe(True).alias("is_kept"),
        tags.alias("tags"),
    )


def parse_submissions(
    submissions: DataFrame,
    loan_tags: Sequence[str] = (),
    property_tags: Sequence[str] = (),
) -> DataFrame:
    """Replace each `body` with `has_block`, `block_chars`, `xml_fault` and an array of `assets`.

    `xml_fault` is null unless the block is malformed. Only the requested tags are parsed, plus those
    needed to distinguish loans from other records.
    """
    passthrough_columns = [name for name in submissions.columns if name != "body"]
    prefixes = submissions.select(
        *passthrough_columns, xml.text_before_block_end(F.col("body")).alias("head")
    )
    blocks = prefixes.select(
        *passthrough_columns, xml.extract_asset_block(F.col("head")).alias("block")
    )
    schema = _build_asset_schema(loan_tags, property_tags)
    session_case_sensitive = is_case_sensitive(submissions.sparkSession)
    case_sensitive = session_case_sensitive or in_exact_case()
    parsed = blocks.select(
        *passthrough_columns,
        F.length("block").cast("bigint").alias("block_chars"),
        xml.parse_block(F.col("block"), schema, case_sensitive).alias("document"),
    )
    corrupt = F.col("document._corrupt_record")
    # Keep error excerpts identical inside and outside `exact_case`, so a refresh matches a full build.
    error_text = (
        corrupt
        if case_sensitive == session_case_sensitive
        else xml.preprocess_block_tags(corrupt, schema)
    )
    return select_with_barrier(
        parsed,
        [*passthrough_columns, "block_chars"],
        has_block=F.isnotnull("document"),
        xml_fault=xml.extract_error_excerpt(error_text),
        assets=F.when(
            corrupt.isNull(),
            F.transform("document.assetData.assets", _build_asset_record),
        ),
    )


def asset_records(
    submissions: DataFrame,
    loan_tags: Sequence[str] = (),
    property_tags: Sequence[str] = (),
) -> DataFrame:
    """Return one row per asset in each well-formed block, with its raw `tags`."""
    parsed = parse_submissions(submissions, loan_tags, property_tags)
    return parsed.select(*submissions.drop("body").columns, F.inline("assets"))


def get_sheet_tags(tags: Column, sheet: str) -> Column:
    """Return the struct holding a sheet's variables: the asset itself or its first property."""
    return tags if sheet == "loan" else F.get(tags["property"], 0)


def get_tag_variables(dictionary: DataDictionary, sheet: str) -> list[Variable]:
    """Return a sheet's tag variables, except `assetNumber`, which comes from the asset record."""
    return [
        variable
        for variable in dictionary.tags(sheet)
        if variable.name != "assetNumber"
    ]


def _get_tag_text(parent: Column, variable: Variable) -> Column:
    tag = parent[variable.name]
    return values.join_codes(tag) if variable.name in rules.CODE_LIST_TAGS else tag


def cast_tags(parent: Column, variables: Sequence[Variable]) -> list[Column]:
    """Cast the given child tags of an element to their declared types."""
    return [v.typed(_get_tag_text(parent, v)).alias(v.name) for v in variables]


def find_invalid_numbers(parent: Column, variables: Sequence[Variable]) -> Column:
    """Return the `tag_name` and `bad_value` of each unparseable numeric tag in an element."""

    def check_variable(variable: Variable) -> Column:
        text = _get_tag_text(parent, variable)
        error = F.struct(
            F.lit(variable.name).alias("tag_name"), text.alias("bad_value")
        )
        return F.when(variable.is_unreadable(text), error)

    typed_null = F.lit(None).cast("struct<tag_name string, bad_value string>")
    numeric_variables = [variable for variable in variables if variable.is_numeric]
    all_plain_numbers = values.are_plain_numbers(
        [
            _get_tag_text(parent, v)
            for v in numeric_variables
            if v.spark_type == LongType()
        ],
        [
            _get_tag_text(parent, v)
            for v in numeric_variables
            if v.spark_type != LongType()
        ],
    )
    errors = F.array_compact(
        F.array(typed_null, *map(check_variable, numeric_variables))
    )
    return F.when(all_plain_numbers, F.array()).otherwise(errors)


def _build_error(reason: str, detail: Column | str, **place: Column | str) -> Column:
    fields = (
        F.lit(place.get(name)).cast(dtype).alias(name)
        for name, dtype in _ERROR_LOCATION_FIELDS.items()
    )
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(detail).alias("detail"), *fields
    )


def get_block_error() -> Column:
    """Return the block-level error that leaves a parsed submission without assets, or null."""
    message = F.concat_ws(
        " near: ", F.lit("not well formed"), values.as_string(F.col("xml_fault"))
    )
    return (
        F.when(
            ~F.col("has_block"),
            _build_error("no_asset_block", "no whole assetData element"),
        )
        .when(F.isnotnull("xml_fault"), _build_error("malformed_xml", message))
        .when(
            F.isnull("assets"),
            _build_error("no_assets", "assetData has no assets element"),
        )
    )


def asset_faults(dictionary: DataDictionary, asset: Column) -> Column:
    """Return an asset's validation errors, each with a `reason`, location and `detail` message."""
    tags, position = asset["tags"], asset["asset_pos"]

    def build_asset_error(
        reason: str, sheet: str, tag: Column, value: Column
    ) -> Column:
        invalid_message = F.concat(
            F.lit("unreadable "), tag, F.lit(" '"), value, F.lit("'")
        )
        message = F.coalesce(invalid_message, F.concat(F.lit("no "), tag))
        detail = F.concat(message, F.lit(" in asset "), position.cast("string"))
        location = {
            "asset_pos": position,
            "sheet": sheet,
            "tag_name": tag,
            "bad_value": value,
        }
        return _build_error(reason, detail, **location)

    def find_numeric_errors(sheet: str) -> Column:
        invalid = find_invalid_numbers(
            get_sheet_tags(tags, sheet), get_tag_variables(dictionary, sheet)
        )
        return F.transform(
            invalid,
            lambda x: build_asset_error("bad_numeric", sheet, x.tag_name, x.bad_value),
        )

    counts = {name: tags[name] for name in rules.PROPERTY_COUNT_TAGS}
    count_tag = F.coalesce(
        *(F.when(tag.isNotNull(), name) for name, tag in counts.items())
    )
    count = values.as_string(F.coalesce(*counts.values()))
    asset_number_error = build_asset_error(
        "missing_asset_number", "loan", F.lit("assetNumber"), asset["asset_number"]
    )
    property_count_error = build_asset_error(
        "bad_property_count", "loan", count_tag, count
    )
    loan_errors = F.array(
        F.when(asset["asset_number"].isNull(), asset_number_error),
        F.when(asset["property_count"].isNull(), property_count_error),
    )
    return (
        F.when(asset["is_kept"], F.concat(*map(find_numeric_errors, SHEETS)))
        .when(asset["is_loan"], F.array_compact(loan_errors))
        .otherwise(F.array())
    )


def _get_first_error(dictionary: DataDictionary) -> Column:
    """Return a parsed submission's most severe error (the first on ties), or null."""

    def rank_severity(error: Column) -> Column:
        return F.array_position(
            F.lit(list(_ASSET_ERROR_REASONS)), error["reason"]
        ).cast("int")

    errors = F.flatten(F.transform("assets", partial(asset_faults, dictionary)))
    sorted_errors = F.array_sort(
        errors, lambda left, right: rank_severity(left) - rank_severity(right)
    )
    return F.coalesce(get_block_error(), F.get(sorted_errors, 0))


def parse_declared_tags(
    submissions: DataFrame, dictionary: DataDictionary, sheets: Sequence[str] = ()
) -> DataFrame:
    """Run `parse_submissions` with all numeric tags, plus every declared tag of `sheets`."""
    loan_tags, property_tags = (
        [
            v.name
            for v in get_tag_variables(dictionary, sheet)
            if v.is_numeric or sheet in sheets
        ]
        for sheet in SHEETS
    )
    return parse_submissions(submissions, loan_tags, property_tags)


def validate_submissions(
    submissions: DataFrame, dictionary: DataDictionary, sheets: Sequence[str] = ()
) -> DataFrame:
    """Replace each `body` with `block_chars`, a failure `reason` and `detail`, and its `assets`.

    `reason` is null for valid submissions and `assets` is null for failed ones. See
    `parse_declared_tags` for `sheets`.
    """
    parsed = parse_declared_tags(submissions, dictionary, sheets)
    passthrough_columns = parsed.drop("has_block", "xml_fault", "assets").columns
    validated = select_with_barrier(
        parsed, [*passthrough_columns, "assets"], fault=_get_first_error(dictionary)
    )
    valid_assets = F.when(F.isnull("fault"), F.col("assets"))
    return validated.select(
        *passthrough_columns,
        "fault.reason",
        "fault.detail",
        valid_assets.alias("assets"),
    )


def submission_verdicts(
    submissions: DataFrame, dictionary: DataDictionary
) -> DataFrame:
    """Replace each `body` with a failure `reason` and `detail`, both null if it is valid."""
    return validate_submissions(submissions, dictionary).drop("block_chars", "assets")


def extract_submissions(
    submissions: DataFrame, dictionary: DataDictionary, sheets: Sequence[str] = SHEETS
) -> DataFrame:
    """Return one row per submission with `reason`, `detail` and an array of typed rows per sheet.

    The arrays are named after their sheets and hold the single-property loans in document order.
    """

    def build_typed_rows(sheet: str) -> Column:
        return F.transform(
            F.filter("assets", lambda asset: asset["is_kept"]),
            lambda asset: F.struct(
                asset["asset_pos"].alias("asset_pos"),
                asset["asset_number"].alias("assetNumber"),
                *cast_tags(
                    get_sheet_tags(asset["tags"], sheet),
                    get_tag_variables(dictionary, sheet),
                ),
            ),
        )

    validated = validate_submissions(submissions, dictionary, sheets)
    typed = validated.withColumns({sheet: build_typed_rows(sheet) for sheet in sheets})
    return typed.drop("block_chars", "assets")


def extract_schema(
    dictionary: DataDictionary, sheets: Sequence[str] = SHEETS
) -> StructType:
    """Return the output schema of `extract_submissions` for input columns `accession` and `body`."""
    schema = StructType(_build_tag_fields(["accession", "reason", "detail"]))
    for sheet in sheets:
        row_schema = (
            StructType()
            .add("asset_pos", IntegerType())
            .add("assetNumber", StringType())
        )
        for variable in get_tag_variables(dictionary, sheet):
            row_schema.add(variable.name, variable.spark_type)
        schema.add(sheet, ArrayType(row_schema))
    return schema


def explode_sheet(extracts: DataFrame, sheet: str) -> DataFrame:
    """Flatten one sheet of extracted submissions into a table keyed by accession and position."""
    return extracts.select("accession", F.inline(sheet))

"""Locate every error in failed submissions so that it can be reported or repaired."""

from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.functions import xml
from loantape.operators import assets
from loantape.operators.barrier import select_with_barrier
from loantape.sources.dictionary import DataDictionary


def submission_faults(submissions: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Return one row per error: the asset, tag and bad value, or the `body_line` of malformed XML.

    Only blocks that Spark's parser rejects are sent to Python, whose parser reports the location
    and cause of the error.
    """
    parsed = assets.parse_declared_tags(
        submissions.withColumn("text", F.col("body")), dictionary
    )
    asset_errors = F.flatten(
        F.transform("assets", partial(assets.asset_faults, dictionary))
    )
    block_error = assets.get_block_error()
    text_prefix = xml.text_before_block_end(
        F.when(F.isnotnull("xml_fault"), F.col("text"))
    )
    failed = select_with_barrier(
        parsed,
        ["accession"],
        faults=F.when(block_error.isNotNull(), F.array(block_error)).otherwise(
            asset_errors
        ),
        head=text_prefix,
    ).filter(F.size("faults") > 0)
    last_line = F.regexp_count("head", F.lit("\n")) + 1
    with_locations = failed.select(
        "accession",
        "faults",
        last_line.alias("last_line"),
        _get_parse_error(xml.extract_asset_block(F.col("head"))),
    )
    body_line = F.col("last_line") - F.col("break.lines_after")
    message = F.concat("break.message", F.lit(" in line "), body_line.cast("string"))
    return with_locations.select("*", F.inline("faults")).select(
        *("accession", "reason", "asset_pos", "sheet", "tag_name", "bad_value"),
        body_line.alias("body_line"),
        F.concat_ws("; ", message, "detail").alias("detail"),
    )


def _get_parse_error(blocks: Column) -> Column:
    """Return the `message` of each block's first parse error and the newline count after it."""

    def find_first_error(block: bytes) -> tuple[str, int]:
        parser = expat.ParserCreate()
        try:
            parser.Parse(block, False)
        except expat.ExpatError as error:
            return expat.ErrorString(error.code), block.count(
                b"\n", parser.ErrorByteIndex
            )
        # An unclosed comment or CDATA section raises no error, as more input could still close it.
        return "unexpected end", 0

    @F.arrow_udf("message string, lines_after bigint")
    def parse_error_udf(batch: pa.Array) -> pa.Array:
        errors = [block and find_first_error(block) for block in batch.to_pylist()]
        return pa.array(
            errors, pa.struct({"message": pa.string(), "lines_after": pa.int64()})
        )

    return parse_error_udf(blocks.cast("binary")).alias("break")

"""Extract the asset block from a submission and parse it with Spark's XML parser."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_BLOCK_OPEN_TAG = "<assetData"
_BLOCK_CLOSE_TAG = "</assetData>"

# Optional schema field that `parse_block` populates with the names of all child elements.
CHILD_NAMES_TAG = "child-names"

_NON_ELEMENT_PATTERN = r"<!\[CDATA\[.*?]]>|<!--.*?-->|<\?.*?\?>"
_TAG_NAME_PATTERN = r"[^\s/<>!?]++"

_PLAIN_NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
_PLAIN_CHARS = re.escape(
    "".join(char for char in map(chr, range(32, 127)) if char not in "<>&-")
)
# Text that is well-formed in any XML context. Excludes `--`, which is illegal inside a comment.
_PLAIN_TEXT_PATTERN = f"[{_PLAIN_CHARS}]*(?:(?:-(?!-)|&amp;)[{_PLAIN_CHARS}]*)*+"
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_CDATA_PATTERN = r"(?s:<!\[CDATA\[.*?]]>)"

_BARE_AMPERSAND_PATTERN = r"&(?!(?:amp|lt|gt|quot|apos|#\w+);)[^<]{0,40}"
# Matches an element with an unescaped ampersand or a mismatched closing tag.
_COMMON_ERRORS_PATTERN = rf"<(\w++)>[^<&]*+(?:{_BARE_AMPERSAND_PATTERN}|</(?!\1>)\w*>)"


def text_before_block_end(body: Column) -> Column:
    """Return the text before the first `</assetData>` tag, or null if there is none."""
    return F.when(
        body.contains(_BLOCK_CLOSE_TAG), F.substring_index(body, _BLOCK_CLOSE_TAG, 1)
    )


def extract_asset_block(prefix: Column) -> Column:
    """Extract and close the block at the last `<assetData` in `prefix`, or return null if absent."""
    content = F.substring_index(prefix, _BLOCK_OPEN_TAG, -1)
    return F.when(
        prefix.contains(_BLOCK_OPEN_TAG),
        F.concat(F.lit(_BLOCK_OPEN_TAG), content, F.lit(_BLOCK_CLOSE_TAG)),
    )


def extract_asset_fragments(body: Column) -> Column:
    """Extract each innermost `<assets>...</assets>` fragment and wrap it as a standalone block.

    The search stops at the first `</assetData>`, or at the end of the submission if there is none.
    """
    fragments = F.split(F.substring_index(body, _BLOCK_CLOSE_TAG, 1), "<assets>")
    closed_fragments = F.filter(
        fragments, lambda fragment, i: (i > 0) & fragment.contains("</assets>")
    )
    open_tags = F.lit(f"{_BLOCK_OPEN_TAG}><assets>")
    close_tags = F.lit(f"</assets>{_BLOCK_CLOSE_TAG}")
    return F.transform(
        closed_fragments,
        lambda fragment: F.concat(
            open_tags, F.substring_index(fragment, "</assets>", 1), close_tags
        ),
    )


def prune_child_elements(
    text: Column, parent: str, names: Iterable[str], keep_one_of: Iterable[str] = ()
) -> Column:
    """Remove the plain-text children of each `parent` listed in `names` to reduce parsing work.

    At least one of the children listed in `keep_one_of` is retained, as are all children after a
    comment, an element with attributes or similar markup. Well-formedness is unchanged.
    """
    retained_names = set(names) & set(keep_one_of)
    leaves_pattern = f"(?:{_build_leaf_pattern(set(names) - retained_names, 'a')}|(?<kept>{_build_leaf_pattern(retained_names, 'b')}))*+"
    sibling_pattern = _WHITESPACE_PATTERN + _build_element_pattern(
        f"(?:{_build_element_pattern()}[^<>]*)*+"
    )
    next_parent_pattern = (
        rf"(?:[^<]*(?:<(?!{parent}>|!\[)|{_CDATA_PATTERN}))*+[^<]*<{parent}>"
    )
    # Each match ends directly inside a parent, so the next element is also one of its children.
    prefix_pattern = rf"\G(?<before>(?!\A){sibling_pattern}|{next_parent_pattern})"
    return F.regexp_replace(text, prefix_pattern + leaves_pattern, "${before}${kept}")


def extract_error_excerpt(block: Column) -> Column:
    """Return an excerpt around the first common XML syntax error in a block, or an empty string."""
    return F.regexp_extract(block, _COMMON_ERRORS_PATTERN, 0)


def parse_block(
    block: Column, asset_schema: StructType, case_sensitive: bool
) -> Column:
    """Parse a block into `struct<assetData: struct<assets: array<asset_schema>>, _corrupt_record>`.

    Missing tags parse as null and empty tags as empty strings. If the block is malformed,
    `_corrupt_record` is set and any partially parsed assets must be ignored.
    A struct with a `CHILD_NAMES_TAG` array field receives the names of all its child elements,
    including those not in the schema. Tag matching is always case-sensitive; `case_sensitive`
    indicates whether the session that runs the query already enforces this.
    """
    block_schema = _build_block_schema(asset_schema)
    tags = set(_iter_field_names(block_schema))
    if CHILD_NAMES_TAG in tags:
        block = _insert_tag_name_markers(block)
    if not case_sensitive:
        block = _mask_case_mismatched_tags(block, tags)
    # The parser stops at the end of the root element, so add an outer root to validate the whole block.
    document = F.concat(F.lit("<block>"), block, F.lit("</block>"))
    return F.from_xml(document, block_schema.add("_corrupt_record", StringType()))


def preprocess_block_tags(block: Column, asset_schema: StructType) -> Column:
    """Apply the tag masking that `parse_block` uses in a case-insensitive session."""
    return _mask_case_mismatched_tags(
        block, set(_iter_field_names(_build_block_schema(asset_schema)))
    )


def _build_block_schema(asset_schema: StructType) -> StructType:
    return StructType().add(
        "assetData", StructType().add("assets", ArrayType(asset_schema))
    )


def _mask_case_mismatched_tags(block: Column, tags: set[str]) -> Column:
    """Mask elements whose names differ from one of `tags` only by case.

    By default `from_xml` would parse `LargestTenant` as `largestTenant`. In the few blocks with
    such an element, every tag that is not an exact match gets a suffix so that the parser ignores
    it. Well-formedness is unchanged.
    """
    known_tag_pattern = rf"{_build_alternation_pattern(tags)}[\s/>]"
    next_unknown_pattern = (
        _build_skip_pattern(f"</?+{known_tag_pattern}") + f"</?+{_TAG_NAME_PATTERN}"
    )
    masked_block = F.regexp_replace(block, next_unknown_pattern, "$0.other")
    return F.when(
        block.rlike(f"<(?!/|{known_tag_pattern})(?iu:{known_tag_pattern})"),
        masked_block,
    ).otherwise(block)


def _insert_tag_name_markers(block: Column) -> Column:
    """Insert a `CHILD_NAMES_TAG` marker before each element, containing that element's name."""
    next_open_tag_pattern = f"({_build_skip_pattern('</')})<({_TAG_NAME_PATTERN})"
    return F.regexp_replace(
        block, next_open_tag_pattern, f"$1<{CHILD_NAMES_TAG}>$2</{CHILD_NAMES_TAG}><$2"
    )


def _build_skip_pattern(tag_pattern: str) -> str:
    """Build a regex that resumes at the last match and skips non-element content and `tag_pattern`."""
    return rf"(?s)\G[^<]*+(?:(?:{tag_pattern}|{_NON_ELEMENT_PATTERN})[^<]*)*+"


def _build_element_pattern(children_pattern: str = "") -> str:
    """Build a regex that matches any element without attributes."""
    return f"<{_PLAIN_NAME_PATTERN}(?:/>|>[^<>]*{children_pattern}</{_PLAIN_NAME_PATTERN}>)"


def _build_leaf_pattern(names: set[str], group_name: str) -> str:
    """Build a regex for a well-formed, text-only element, capturing its tag name as `group_name`."""
    plain_names = {
        name
        for name in names
        if re.fullmatch(f"(?!{_BLOCK_OPEN_TAG})<{_PLAIN_NAME_PATTERN}", f"<{name}")
    }
    name_pattern = _build_alternation_pattern(plain_names) if plain_names else "(?!)"
    return rf"{_WHITESPACE_PATTERN}<(?<{group_name}>{name_pattern})(?:>{_PLAIN_TEXT_PATTERN}</\k<{group_name}>>|/>)"


def _build_alternation_pattern(names: set[str]) -> str:
    """Build a regex that matches any of `names`, grouped by first letter to limit backtracking."""
    groups = (
        re.escape(first_char)
        + "(?:"
        + "|".join(re.escape(name[1:]) for name in group)
        + ")"
        for first_char, group in groupby(sorted(names), key=lambda name: name[0])
    )
    return "(?:" + "|".join(groups) + ")"


def _iter_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _iter_field_names(field.dataType)

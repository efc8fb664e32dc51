"""Line-level text cleaning and document quality filtering using only built-in Spark functions.

All rules are evaluated per row, so the plan is a single scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.llm.rows import (
    WORD_PATTERN,
    let,
    unwrap_row,
    text_or_empty,
    split_words,
    wrap_row,
)
from loantape.operators.barrier import select_with_barrier

SYMBOL_PATTERN = "[#*$%&|<>]"

# Common navigation link labels, matched against the whole line.
MENU_ITEMS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Markers that distinguish notices from prose: copyright, license names, URLs and consent wording.
LICENSE_NOTICE_MARKERS = (
    "©",
    "(c)",
    "copyright",
    "license",
    "licence",
    "apache",
    "bsd",
    "cc by",
    "creative commons",
    "gpl",
    "mit",
    "http",
    "https",
    "www",
    "by continuing",
    "by using",
    "our site",
    "our website",
    "this site",
    "this website",
    "you accept",
    "you agree",
    "your browser",
    "your experience",
)

_SENTENCE_END_PATTERN = r"[.!?…]['\"”’»)\]]*(\s|$)|[。！？؟।]"
_NOISE_PATTERN = rf"{SYMBOL_PATTERN}+|[!?]{{2,}}"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/]\s"

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_lost_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line needs a sentence terminator and at most this many runs of symbols or "!!" per word.
    max_noise_per_word: float = 0.3
    # A line is navigation if it is a menu item or has at least this many separators per word.
    menu_items: Sequence[str] = MENU_ITEMS
    min_separators_per_word: float = 0.2
    # A short line is boilerplate if it has a boilerplate phrase and a notice marker, or if such
    # phrases cover at least `min_boilerplate_percent` of it.
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    notice_signs: Sequence[str] = LICENSE_NOTICE_MARKERS
    min_boilerplate_percent: int = 40
    max_boilerplate_words: int = 30
    # A document fails if it is short or repetitive, or if line removal drops too many words.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50


def apply_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `RESULT_COLUMNS`: text metrics, `clean_text` and the `kept` flag.

    The metrics up to `base_failed` describe the original text. `n_dup_lines` counts lines that
    contain a word and duplicate an earlier line; `n_repeat_words` counts words covered by any
    repeated n-gram. A removed line is attributed to the first rule it violates: navigation,
    boilerplate, punctuation. Lines with no words are always retained. Null or empty text yields 0
    for every metric and fails the minimum length check. Rows are evaluated independently.
    """
    text = F.col("text")
    df = select_with_barrier(
        wrap_row(documents, text_or_empty().alias("text")),
        ["row", "text"],
        words=split_words(text),
        lines=F.transform(F.split(text, "\n"), _line_with_word_count),
    )
    df = select_with_barrier(
        df,
        ["row", "text", "words"],
        repeats=_find_repeated_ngram_starts(F.col("words"), rules.repeat_window),
        lines=F.transform(
            "lines",
            lambda line: line.withField("fault", _first_violated_rule(line, rules)),
        ),
    )
    metrics = {**_text_metrics(rules), **_line_metrics()}
    df = select_with_barrier(
        df,
        ["row", "lines"],
        **{name: value.cast("long") for name, value in metrics.items()},
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    output_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * F.col("n_lost_words") <= rules.max_lost_percent * word_count),
        "clean_text": F.array_join(
            F.filter("lines", lambda line: line.fault.isNull()).text, "\n"
        ),
    }
    return unwrap_row(df.withColumns(output_columns), *RESULT_COLUMNS)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with `text` replaced by the cleaned text."""
    valid_df = apply_rules(wrap_row(documents, "text"), rules).filter("kept")
    return valid_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    """Build a regex matching any of the literal phrases, or nothing if there are none."""
    return "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"


def _line_with_word_count(line: Column) -> Column:
    return F.struct(line.alias("text"), _count(line, WORD_PATTERN).alias("words"))


def _is_boilerplate_notice(text: Column, rules: QualityRules) -> Column:
    phrase_pattern = f"(?iu){_build_alternation_pattern(rules.boilerplate)}"
    has_marker = text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{_build_alternation_pattern(rules.notice_signs)})(?!\p{{L}})"
    )
    matched_chars = F.length(text) - F.length(
        F.regexp_replace(text, phrase_pattern, "")
    )
    has_high_coverage = 100 * matched_chars >= rules.min_boilerplate_percent * F.length(
        text
    ).cast("long")
    return text.rlike(phrase_pattern) & (has_marker | has_high_coverage)


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line violates, or null if it passes."""
    text, word_count = line.text, line.words
    is_menu = _count(text, _MENU_SEPARATOR_PATTERN) >= F.greatest(
        F.lit(2), rules.min_separators_per_word * word_count
    )
    is_menu_item = text.rlike(
        rf"(?iu)^\P{{L}}*+(?:{_build_alternation_pattern(rules.menu_items)})\P{{L}}*$"
    )
    is_notice = (word_count <= rules.max_boilerplate_words) & _is_boilerplate_notice(
        text, rules
    )
    is_noisy = _count(text, _NOISE_PATTERN) > F.greatest(
        F.lit(1), rules.max_noise_per_word * word_count
    )
    return (
        F.when(word_count == 0, None)
        .when(is_menu | is_menu_item, "navigation")
        .when(is_notice, "boilerplate")
        .when(is_noisy | ~text.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash the n-gram starting at each position, using prefix doubling."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        shifted = F.slice(hashes, step + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    hashes, prefix_size = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step := min(prefix_size, ngram_size - prefix_size):
        hashes, prefix_size = (
            let(hashes, lambda current: extend_hashes(current, step)),
            prefix_size + step,
        )
    return hashes


def _find_repeated_ngram_starts(words: Column, ngram_size: int) -> Column:
    """Return the sorted start positions of the n-grams that occur more than once."""

    def build_ngram(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole word array for each n-gram.
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        )
        return F.struct(ngram_text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram.text == prev_ngram.text) | (ngram.text == next_ngram.text)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    # Skip the sort when all n-gram hashes are distinct, which is true for most texts.
    word_count = F.size(words)
    may_repeat = (word_count > ngram_size) & (
        F.size(F.array_distinct(_hash_ngrams(words, ngram_size))) < word_count
    )
    starts = let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), word_count - ngram_size), build_ngram)
        ),
        find_duplicate_starts,
    )
    return F.when(may_repeat, starts).otherwise(F.array().cast("array<int>"))


def _text_metrics(rules: QualityRules) -> dict[str, Column]:
    non_blank_lines = F.filter("lines", lambda line: line.words > 0).text
    # Count each repeated n-gram only up to the start of the next, so overlaps are counted once.
    covered_word_counts = F.transform(
        "repeats",
        lambda start, i: F.least(
            F.lit(rules.repeat_window), F.get("repeats", i + 1) - start
        ),
    )
    return {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count(F.col("text"), SYMBOL_PATTERN),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": _array_sum(covered_word_counts),
    }


def _line_metrics() -> dict[str, Column]:
    def count_violations(rule: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.fault == rule))

    return {
        "n_punctuation_lines": count_violations("punctuation"),
        "n_navigation_lines": count_violations("navigation"),
        "n_boilerplate_lines": count_violations("boilerplate"),
        "n_lost_words": _array_sum(
            F.filter("lines", lambda line: line.fault.isNotNull()).words
        ),
    }

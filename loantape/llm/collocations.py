"""Extract collocations for each language and rank them by association strength."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.phrase_counts import PhraseCounts, count_phrases
from loantape.llm.runtime import stored_result
from loantape.operators.skew import join_hot_keys
from loantape.session import get_task_count

# Scores are Dice coefficients in millionths. Two parts that always co-occur get the maximum.
MAX_SCORE = 1_000_000


@stored_result
def find_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the top-scoring phrases for each language.

    Output columns are `lang`, `rank`, `phrase`, `count`, `left`, `right`, `total` and `score`.

    ASCII letters are lowercased, and phrases never span punctuation or line breaks. A candidate has
    2 to `max_words` words and occurs at least `min_count` times, including overlaps. Its score is
    the minimum over all two-way splits, taking the first split on ties. `left` and `right` are the
    frequencies of that split's two parts, and `total` is the language's word count. A candidate is
    dropped if a longer one containing it has at least `nested_percent` percent of its count. Score
    ties are broken by count, then by the phrase's byte order.

    Counts are exact, and duplicate rows are counted each time. A null `lang` becomes `und`, null
    text is treated as empty, and no other column is read. Languages without candidates are omitted.
    """
    if max_words < 2:
        raise ValueError("A phrase has at least two words.")
    counts = count_phrases(documents, min_count, max_words)
    scored = _score_candidates(
        _drop_nested_phrases(counts.phrases, nested_percent), counts
    )
    # Rank within salted groups first so that no single task sorts all of a language's candidates.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(get_task_count(documents.sparkSession)))
    top_phrases = _first(_first(scored, top, F.col("lang"), salt), top, F.col("lang"))
    return top_phrases.join(counts.languages, "lang").select(
        "lang", "rank", "phrase", "count", "left", "right", "total", "score"
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that products can exceed 64 bits without overflow."""
    return count.cast("decimal(20, 0)")


def _drop_nested_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `percent` percent of their count.

    Checking one-word extensions is enough, since no longer extension can be more frequent.
    """
    subphrases = (F.slice("ids", start, F.size("ids") - 1) for start in (1, 2))
    extension_counts = (
        phrases.filter(F.size("ids") > 2)
        .select(F.explode(F.array(*subphrases)).alias("ids"), "count")
        .groupBy("ids")
        .agg(F.max("count").alias("longer"))
    )
    is_nested = 100 * _widen_count(F.col("longer")) >= percent * _widen_count(
        F.col("count")
    )
    return (
        phrases.join(extension_counts, "ids", "left")
        .filter(~is_nested.eqNullSafe(True))
        .drop("longer")
    )


def _score_candidates(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Score candidates, looking up their prefixes, suffixes and words (in order) in one join."""
    num_splits = F.size("ids") - 1
    parts = F.col("parts")
    split_points = F.sequence(F.lit(1), num_splits)
    lookup_keys = F.concat(
        F.transform(split_points, lambda split: F.slice("ids", 1, split)),
        F.transform(split_points, lambda split: F.slice("ids", split + 1, num_splits)),
        F.transform("ids", lambda word_id: F.array(word_id)),
    )
    ngram_counts = (
        counts.words.select(F.array("word_id").alias("ids"), "count", "lang", "word")
        .unionByName(counts.phrases, allowMissingColumns=True)
        .toDF("part", "part_count", "lang", "word")
    )
    exploded = candidates.select(
        "ids", "count", F.posexplode(lookup_keys).alias("slot", "part")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("slot", "part_count", "lang", "word"))
    )
    grouped = (
        join_hot_keys(exploded, ngram_counts, "part")
        .groupBy("ids", "count")
        .agg(sorted_parts.alias("parts"))
    )

    def score_split(split: Column) -> Column:
        left = parts[split - 1].part_count
        right = parts[num_splits + split - 1].part_count
        numerator = 2 * MAX_SCORE * _widen_count(F.col("count"))
        denominator = _widen_count(left) + _widen_count(right)
        score = F.call_function("div", numerator, denominator).alias("score")
        return F.struct(
            score, split.alias("cut"), left.alias("left"), right.alias("right")
        )

    words = F.slice(parts.word, 2 * num_splits + 1, num_splits + 1).cast(
        "array<string>"
    )
    return grouped.withColumn(
        "weakest", F.array_min(F.transform(split_points, score_split))
    ).select(
        parts[0].lang.alias("lang"),
        F.array_join(words, " ").alias("phrase"),
        "count",
        "weakest.*",
    )


def _first(scored: DataFrame, top: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.desc("count"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(window).cast("long"))
    return ranked.filter(F.col("rank") <= top)

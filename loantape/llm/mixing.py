"""Mix sources to target weights by repeating whole documents and sampling by quality.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample, following Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006): each
document gets an exponential random key divided by its quality, and documents are selected in key
order until their cumulative size reaches the budget. Prefix sums are computed in two stages, first
over a source's key ranges and then over the keys in the range containing the cutoff. This way no
task sorts an entire source, and document text is never sorted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.rows import WORD_PATTERN, doc_id, unwrap_row, text_or_empty, wrap_row
from loantape.llm.runtime import store, stored_result
from loantape.operators.skew import join_hot_keys
from loantape.sources.ordered import add_row_number

_BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are measured in words.

    `weight` is an expression over `source` and `source_no`, the zero-based index of the source in
    code point order with nulls last. `quality` is an expression over the document columns. Sources
    without a positive weight are excluded, and documents without a positive quality are sampled
    last.
    """

    weight: Column
    quality: Column
    # Target size of the mix, as a multiple of the corpus size.
    scale: float = 1.0
    # Maximum copies per document. A capped source's shortfall is redistributed by weight.
    max_epochs: int = 2
    seed: int = 0


def plan_mix(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (the
    number of words selected).

    Sampling keys are deterministic given the seed, id and text, so reruns are reproducible and
    duplicate rows are selected or skipped together. A source misses its target by at most half the
    size of the document at its cutoff, counting all its duplicates. A null source is treated as a
    separate source, and null text has size 0.
    """
    drawn = store(documents.select(doc_id(), *_sampling_columns(recipe)), "drawn")
    planned = join_hot_keys(drawn, _quotas(drawn, recipe), "source").withColumn(
        "copies", _num_copies()
    )
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", selected_words
    )


def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies, preserving all columns."""
    quotas = _quotas(
        store(documents.select(*_sampling_columns(recipe)), "drawn"), recipe
    )
    planned = join_hot_keys(
        wrap_row(documents, *_sampling_columns(recipe)), quotas, "source"
    )
    repeats = F.array_repeat(F.lit(0), _num_copies().cast("int"))
    return unwrap_row(planned.select("row", F.explode(repeats)))


def plain_text_share() -> Column:
    """Return a heuristic quality score: near 1 for prose, and lower as symbol density rises."""
    symbol_count = F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>!]"))
    return 1 / (1 + 20.0 * symbol_count / (F.octet_length(text_or_empty()) + 1))


def _sampling_columns(recipe: MixConfig) -> list[Column]:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), doc_id(), text_or_empty()), 12
    )
    exponential = -F.log((hash_bits + 0.5) / 2**52)
    quality = F.greatest(
        F.nanvl(recipe.quality.cast("double"), F.lit(0.0)), F.lit(1e-100)
    )
    return [
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (exponential / F.least(quality, F.lit(1e100))).alias("key"),
    ]


def _num_copies() -> Column:
    key, cutoff = F.col("key"), F.col("cut_key")
    is_sampled = (key < cutoff) | ((key == cutoff) & F.col("takes_cut"))
    return F.col("epochs") + F.when(is_sampled, 1).otherwise(0)


@stored_result
def _quotas(drawn: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each source's `source_size`, `target`, full `epochs` and sampling cutoff key."""
    sources = _compute_targets(drawn, recipe)
    # For any quality distribution, a unit interval of log(key) is expected to hold at most 37% of
    # the rows.
    block = F.floor(F.log("key") * (32 + F.col("rows") / _BLOCK_ROWS))
    keys = join_hot_keys(drawn, sources.filter("budget > 0"), "source").withColumn(
        "block", block
    )
    cutoff_blocks = store(
        _find_budget_cutoff(keys, "block").drop("size"), "last-blocks"
    )
    candidate_keys = keys.drop("budget").join(cutoff_blocks, ["source_no", "block"])
    cutoffs = _find_budget_cutoff(candidate_keys, "key").select(
        "source_no",
        F.col("key").alias("cut_key"),
        (F.col("size") / 2 < F.col("budget")).alias("takes_cut"),
    )
    return sources.join(cutoffs, "source_no", "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "takes_cut"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find, per source, the value of `order_col` at which the cumulative size reaches `budget`.

    Returns that value with its `size` and the `budget` remaining before it.
    """
    sizes = df.groupBy("source_no", "budget", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_no").orderBy(order_col)
    ) - F.col("size")
    remaining = sizes.withColumn("budget", F.col("budget") - preceding_size)
    return remaining.filter((F.col("budget") > 0) & (F.col("budget") <= F.col("size")))


def _compute_targets(drawn: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's target, split into full `epochs` and a remaining word `budget`."""
    sizes = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    numbered = add_row_number(sizes, [], [F.asc_nulls_last("source")], "source_no")
    weight = F.greatest(F.nanvl(recipe.weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = store(
        numbered.withColumn("source_no", F.col("source_no") - 1).withColumn(
            "weight", weight
        ),
        "sources",
    )
    size = F.col("source_size")
    limit = recipe.max_epochs * F.col("source_size")
    target = F.least(
        limit.cast("double"),
        _solve_words_per_weight(sources, limit, recipe.scale) * F.col("weight"),
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "budget": target - epochs * size}
    )


def _solve_words_per_weight(sources: DataFrame, limit: Column, scale: float) -> float:
    """Solve for words per unit of weight, redistributing the shortfall of capped sources."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit < words_per_weight * F.col("weight")
        num_capped, corpus_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (scale * corpus_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped

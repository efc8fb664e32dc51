"""Fuzzy-match properties by name and address to find records that may be the same building.

Similarity is the Jaccard index of two texts' trigrams. Identical texts are deduplicated until the
final step and always match. Other candidates come from MinHash LSH (Broder, 1997; Indyk and
Motwani, 1998) and are verified with the exact similarity, so there are no false positives.
"""

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.analytics.properties import get_latest_reports
from loantape.functions.text import letters_and_digits, trigrams
from loantape.operators.barrier import select_with_barrier
from loantape.operators.pairs import TILE_SIZE, generate_member_pairs, tiled_join
from loantape.operators.skew import join_hot_keys
from loantape.session import get_core_count, get_task_count
from loantape.sources.scratch import materialize, materialize_and_aggregate

BANDS, BAND_HASHES = 60, 5

# Hash several bands per row, up to a width that Spark's whole-stage codegen still supports.
_HASHES_PER_ROW = 60
_TEXTS_PER_TASK = 100_000


def find_similar_properties(
    properties: DataFrame,
    threshold: float = 0.6,
    bands: int = BANDS,
    hashes: int = BAND_HASHES,
) -> DataFrame:
    """Return same-state property pairs from different trusts with similarity >= `threshold`.

    Whether a pair is found depends only on its two texts. At similarity `s`, the false negative
    probability is `(1 - s**hashes)**bands`, under 1% at 0.6 with the defaults. More `hashes` per
    band reduce spurious candidates in very large tables, but need more `bands` for the same recall.
    """
    descriptions = materialize(
        _build_property_descriptions(properties), "property-texts"
    )
    texts = descriptions.groupBy("text_id", "state", "text").agg(
        F.min(F.xxhash64("cik")).alias("least_trust"),
        F.max(F.xxhash64("cik")).alias("greatest_trust"),
    )
    texts, num_texts = materialize_and_aggregate(texts, "distinct-texts", F.count("*"))
    num_partitions = max(
        get_core_count(properties.sparkSession), num_texts // _TEXTS_PER_TASK
    )
    bucket_members = _assign_lsh_buckets(
        texts.repartition(num_partitions, "text_id"), bands, hashes
    )
    matches = _measured(_find_candidate_pairs(bucket_members), texts).filter(
        F.col("similarity") >= threshold
    )
    cross_trust_texts = texts.filter(F.col("least_trust") != F.col("greatest_trust"))
    text_pairs = matches.union(
        cross_trust_texts.select("text_id", "text_id", F.lit(1.0))
    )
    return _expand_to_property_pairs(
        materialize(text_pairs, "similar-texts"), _batch_property_ids(descriptions)
    )


def _build_property_descriptions(properties: DataFrame) -> DataFrame:
    """Return each property's latest state and normalized text, with a `text_id` hash of both."""
    text = letters_and_digits(F.concat("property_name", "street_address"))
    return (
        get_latest_reports(properties)
        .select(
            "property_id",
            "cik",
            F.upper("state_code").alias("state"),
            text.alias("text"),
        )
        .filter(F.isnotnull("state") & (F.length("text") >= 3))
        .withColumn("text_id", F.unhex(F.md5(F.concat_ws(":", "state", "text"))))
    )


def _prefix_columns_with_other(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _assign_lsh_buckets(texts: DataFrame, bands: int, hashes: int) -> DataFrame:
    """Return one row per text and band, with a `bucket` derived from the band's MinHash values."""
    bands_per_row = max(1, _HASHES_PER_ROW // hashes)
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "salted"))
        for seed in range(bands_per_row * hashes)
    ]
    buckets = [F.xxhash64(*band) for band in batched(minhashes, hashes)]
    passthrough_cols = texts.drop("state", "text").columns
    bucket_members = (
        texts.withColumn("gram", F.explode(trigrams("text")))
        .withColumn(
            "salt",
            F.explode(F.sequence(F.lit(1), F.lit(math.ceil(bands / bands_per_row)))),
        )
        .withColumn("salted", F.xxhash64("salt", "state", "gram"))
        .groupBy(*passthrough_cols, "salt")
        .agg(F.array(*buckets).alias("buckets"))
        .select(*passthrough_cols, F.explode("buckets").alias("bucket"))
    )
    return materialize(bucket_members, "minhash-buckets")


def _find_candidate_pairs(bucket_members: DataFrame) -> DataFrame:
    """Return the distinct text pairs that share a bucket, skipping single-trust buckets."""
    has_multiple_trusts = F.min("least_trust") != F.max("greatest_trust")
    buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("size"), has_multiple_trusts.alias("is_mixed"))
        .filter((F.col("size") > 1) & F.col("is_mixed"))
    )
    candidates = join_hot_keys(
        bucket_members, materialize(buckets, "crowded-buckets"), "bucket"
    )
    pairs = generate_member_pairs(candidates, "bucket", "text_id", "size")
    return pairs.select("text_id", "other_text_id").distinct()


def _measured(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the exact Jaccard `similarity` to each candidate pair."""
    texts = texts.select("text_id", "state", "text")
    pairs = (
        candidates.join(texts, "text_id")
        .join(_prefix_columns_with_other(texts), "other_text_id")
        .filter(F.col("state") == F.col("other_state"))
        .withColumns({"grams": trigrams("text"), "other_grams": trigrams("other_text")})
    )
    overlap = F.array_intersect("grams", "other_grams")
    union = F.array_union("grams", "other_grams")
    return select_with_barrier(
        pairs, candidates.columns, similarity=F.size(overlap) / F.size(union)
    )


def _batch_property_ids(descriptions: DataFrame) -> DataFrame:
    """Collect property `ids` into bounded batches per text and trust; count batches per text."""
    keys = ["text_id", "cik"]
    key_counts = descriptions.groupBy(*keys).agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("parts")
    )
    batches = (
        join_hot_keys(descriptions, key_counts, keys)
        .groupBy(*keys, F.pmod(F.xxhash64("property_id"), "parts"))
        .agg(
            F.min("property_id").alias("bundle"),
            F.collect_list("property_id").alias("ids"),
        )
    )
    text_counts = key_counts.groupBy("text_id").agg(F.sum("parts").alias("bundles"))
    with_counts = join_hot_keys(
        batches.select(*keys, "bundle", "ids"), text_counts, "text_id"
    )
    return materialize(with_counts, "property-bundles")


def _expand_to_property_pairs(text_pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Expand text pairs into property pairs, spreading frequent texts across tasks to limit skew.

    Batches are joined before their ids are exploded, so duplicates within a trust are never paired.
    """
    join_keys = ["text_id", "other_text_id", "similarity"]
    counts = batches.select("text_id", "bundles").distinct()
    members = batches.drop("bundles")
    pairs = text_pairs.join(counts, "text_id").join(
        _prefix_columns_with_other(counts), "other_text_id"
    )
    left = pairs.join(members, "text_id")
    right = pairs.join(_prefix_columns_with_other(members), "other_text_id")
    trust = F.col("cik")
    other_trust = F.col("other_cik")
    # Self-joining a text yields each pair of its trusts in both orders, so keep only one.
    is_duplicate = (F.col("text_id") == F.col("other_text_id")) & (trust > other_trust)
    return (
        tiled_join(left, right, join_keys, "bundle", "bundles")
        .filter((trust != other_trust) & ~is_duplicate)
        .repartition(get_task_count(batches.sparkSession), "bundle", "other_bundle")
        .select("similarity", "other_ids", F.explode("ids").alias("id"))
        .select("similarity", "id", F.explode("other_ids").alias("other_id"))
        .select(
            F.least("id", "other_id").alias("property_id"),
            F.greatest("id", "other_id").alias("other_property_id"),
            "similarity",
        )
    )

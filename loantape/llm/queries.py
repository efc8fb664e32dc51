"""Queries that run the corpus operators with their production settings.

Each query takes a SparkSession and a directory containing `documents.parquet` and `labels.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.llm.collocations import find_collocations
from loantape.llm.exact_dedup import find_duplicate_groups
from loantape.llm.line_dedup import deduplicate_lines
from loantape.llm.mixing import MixConfig, plain_text_share, plan_mix
from loantape.llm.packing import chunk_documents, assign_chunks_to_sequences
from loantape.llm.quality_classifier import score_documents
from loantape.llm.quality_rules import apply_rules
from loantape.llm.rows import text_bytes
from loantape.llm.sharding import shuffle_into_shards
from loantape.llm.simhash import near_copy_groups
from loantape.llm.suffix_dedup import remove_repeated_passages
from loantape.llm.token_counts import count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

QUALITY_THRESHOLD = 0.5
# The edit distance threshold scales with line length: long lines may differ by one long word or a
# few short ones, while very short lines must match exactly.
MAX_LINE_EDITS = 16
LINE_CHARS_PER_EDIT = 12
NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
SHINGLE_WORDS = 3
FINGERPRINT_RADIUS = 3
PASSAGE_BYTES = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the third of document IDs whose labels are held out for classifier evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier's training labels, excluding the holdout set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def default_mix_config() -> MixConfig:
    """Return a mix of 1.5x the corpus size, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    weight_index = (F.col("source_no") % len(SOURCE_WEIGHTS)).cast("int")
    return MixConfig(
        F.lit(list(SOURCE_WEIGHTS))[weight_index],
        plain_text_share(),
        scale=1.5,
        max_epochs=2,
    )


def build_checksummed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks for packing, with a checksum for verifying their token IDs."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return chunk_documents(
        documents, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk to a sequence and offset."""
    chunks_df = build_checksummed_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return assign_chunks_to_sequences(chunks_df.drop("ids"), SEQUENCE_LENGTH)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    groups_df = find_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout."""
    scores_df = score_documents(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each text and count the removed lines."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return deduplicate_lines(
        documents, MAX_LINE_EDITS, chars_per_edit=LINE_CHARS_PER_EDIT
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag, and cleaned text length and hash."""
    metrics_df = apply_rules(read_documents(spark, data_dir).select("doc_id", "text"))
    clean_text_columns = {
        "clean_chars": F.length("clean_text").cast("long"),
        "clean_sha256": F.sha2("clean_text", 256),
    }
    return metrics_df.withColumns(clean_text_columns).drop("text", "clean_text")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a uniform shuffle into shards whose sizes differ by at most 1 row."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return shuffle_into_shards(documents, NUM_SHARDS).select(
        "doc_id",
        # Record size is the text plus an 8-byte length field.
        (F.length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    return plan_mix(read_documents(spark, data_dir), default_mix_config()).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = near_copy_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, FINGERPRINT_RADIUS
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_BYTES
    )
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2-4 words, at least 30 occurrences)."""
    collocations_df = find_collocations(
        read_documents(spark, data_dir), min_count=30, max_words=4, top=2000
    )
    return collocations_df.withColumnsRenamed(
        {"count": "a", "left": "l", "right": "r", "total": "n"}
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last return document rows with the input schema. Each handles nulls,
duplicate rows and empty tables as documented by its operator in `loantape.llm`.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from loantape.llm import queries
from loantape.llm.exact_dedup import drop_exact_duplicates
from loantape.llm.mixing import mix_documents
from loantape.llm.packing import build_sequences, assign_chunks_to_sequences
from loantape.llm.quality_classifier import filter_by_quality_score
from loantape.llm.runtime import lean_storage
from loantape.llm.sharding import shuffle_into_shards, write_shards
from loantape.llm.simhash import drop_near_duplicates
from loantape.session import session_builder
from loantape.sources.scratch import (
    materialized,
    scratch_path,
    scratch_scope,
    stored_at,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    labels = queries.read_training_labels(spark, sf_dir)
    return filter_by_quality_score(docs, labels, queries.QUALITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving document ids."""
    return mix_documents(docs, queries.default_mix_config())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token id chunks with a sequence and offset."""
    return assign_chunks_to_sequences(
        queries.build_checksummed_chunks(docs), queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with lean_storage(spark), ExitStack() as cleanup_stack:
        for name, stage in intermediate_stages:
            # Delete a stage's input and scratch tables as soon as its output is written.
            with cleanup_stack.pop_all(), scratch_scope(spark):
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
        result_path = scratch_path(spark, last_name)
        with scratch_scope(spark):
            return stored_at(last_stage(spark, docs, sf_dir), result_path)


def write_training_shards(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Run the stages, and write the padded sequences to a new folder as shuffled shards."""
    with scratch_scope(spark):
        sequences = build_sequences(run(spark, sf_dir), queries.SEQUENCE_LENGTH)
        write_shards(shuffle_into_shards(sequences, queries.NUM_SHARDS), out_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=write_training_shards.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    arguments = parser.parse_args()
    write_training_shards(
        session_builder("corpus").getOrCreate(), arguments.tables, arguments.out
    )

"""Cluster near-duplicates with SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loantape.llm.hamming_join import find_spanning_edges
from loantape.llm.rows import doc_id, filter_documents_by_keys, text_bytes, text_hash
from loantape.llm.runtime import store, stored_result
from loantape.operators.components import connected_components_from_edges
from loantape.operators.skew import first_per_key, join_hot_keys
from loantape.sources.shipping import ship_package

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the 64-bit SimHash of a text as little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased.
    A text shorter than a shingle is treated as one shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


@stored_result
def near_copy_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns `doc_id`, `text_hash`, `fingerprint`, `root` and `component_id`. Clusters are the
    connected components of fingerprints within Hamming distance `radius`; no matching pair is
    missed. `component_id` is the cluster's minimum `doc_id` and `root` is its minimum fingerprint.
    Null and empty texts have fingerprint 0 and are matched like any other. Fingerprints are
    deduplicated before comparison.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    hashed_df = documents.select(
        doc_id(), text_hash(), simhash(text_bytes()).alias("fingerprint")
    )
    fingerprints_df = store(hashed_df, "fingerprints")
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), radius)
    roots_df = connected_components_from_edges(edges_df, "fingerprint", "other")
    clustered_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = join_hot_keys(clustered_df, component_ids_df, "root").drop("first_id")
    return fingerprints_df.join(labeled_df, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_copy_groups` cluster: the one with the smallest `doc_id`."""
    clusters_df = near_copy_groups(documents, shingle_words, radius)
    representatives_df = first_per_key(
        clusters_df, ["root"], [F.asc_nulls_last("doc_id"), "text_hash"]
    )
    return filter_documents_by_keys(documents, representatives_df)

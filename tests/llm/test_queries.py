"""Tests for the corpus queries on sample and empty tables."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loantape.llm import queries
from loantape.llm.line_dedup import deduplicate_lines
from loantape.llm.sharding import shuffle_into_shards
from loantape.llm.sql import load_statement
from tests.llm import brute_force
from tests.llm.samples import make_prose, table, tokenizer_file
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple[int, str]]:
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


def reference_token_ids(
    filename: str, texts: list[tuple[int, str]]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.exact_dedup, "equal_text_groups"),
        (queries.quality_rules, "text_measures"),
        (queries.source_mixing, "source_targets"),
        (queries.collocations, "ranked_collocations"),
    ],
)
def test_query_matches_duckdb_sql(spark, sample, query, name):
    connection = duckdb.connect()
    connection.read_parquet(str(sample / "documents.parquet")).create_view("documents")
    expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(
        query(spark, str(sample)).select(*expected.column_names).toArrow(), expected
    )


def test_every_token_is_packed_once_into_nearly_full_sequences(spark, sample, texts):
    expected = []
    for doc_id, ids in reference_token_ids("word_bpe_49k.json", texts).items():
        ids_with_eos = np.array([*ids, 1], "<u4")
        chunks = (
            (start, ids_with_eos[start : start + 2048])
            for start in range(0, len(ids_with_eos), 2048)
        )
        expected += [
            (doc_id, start, len(c), zlib.crc32(c), len(ids_with_eos))
            for start, c in chunks
        ]
    assignments = queries.packing(spark, str(sample)).toPandas().sort_values("offset")
    assert sorted(row[:5] for row in assignments.itertuples(index=False)) == expected
    lengths = assignments.groupby("sequence_id").length
    assert (lengths.cumsum() - assignments.length == assignments.offset).all()
    assert lengths.sum().max() == 2048 and lengths.sum().mean() > 0.99 * 2048


def test_token_counts_match_reference_tokenizer(spark, sample, texts):
    counts = {
        n: len(ids)
        for n, ids in reference_token_ids("byte_bpe_50k.json", texts).items()
    }
    expected = [
        (n, len(text.encode()), counts[n], counts[n] > 512) for n, text in texts
    ]
    assert collect_sorted(queries.token_counts(spark, str(sample))) == expected


def test_sharding_assigns_each_document_one_slot_in_balanced_shards(
    spark, sample, texts
):
    manifest = collect_sorted(queries.sharding(spark, str(sample)))
    records = ((doc_id, text.encode()) for doc_id, text in texts)
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in records
    ]
    assert [row[:4] for row in manifest] == expected
    expected_positions = [
        (index % 24, index // 24, None) for index in range(len(texts))
    ]
    assert sorted(row[4:] for row in manifest) == sorted(expected_positions)


def test_manifest_is_computed_from_post_shuffle_text(spark, sample, texts, monkeypatch):
    def shuffle_and_append_marker(rows, shards):
        return shuffle_into_shards(rows, shards).withColumn(
            "text", F.concat_ws("", "text", marker)
        )

    marker = F.lit("!")
    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_append_marker)
    records = ((doc_id, f"{text}!".encode()) for doc_id, text in texts)
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in records]
    assert (
        collect_sorted(
            queries.sharding(spark, str(sample)), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_simhash_dedup_matches_brute_force(spark, sample, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts}
    groups = brute_force.hamming_groups(set(fingerprints.values()), 3)
    roots = {value: min(group) for group in groups for value in group}
    first_id_by_root = {}
    expected = [
        (n, f"{bits:016x}", first_id_by_root.setdefault(roots[bits], n))
        for n, bits in fingerprints.items()
    ]
    assert collect_sorted(queries.simhash_dedup(spark, str(sample))) == expected


def test_line_dedup_matches_brute_force(spark, sample, texts):
    cleaned = collect_sorted(queries.line_dedup(spark, str(sample)), "doc_id", "text")
    assert (
        cleaned
        == brute_force.without_repeated_lines(texts, 16, chars_per_edit=12)
        != texts
    )


def test_line_dedup_matches_brute_force_at_fixed_threshold(spark, sample, texts):
    cleaned_df = deduplicate_lines(
        queries.read_documents(spark, str(sample)), max_edits=2
    )
    expected = brute_force.without_repeated_lines(texts, 2)
    assert collect_sorted(cleaned_df, "doc_id", "text") == expected != texts


def test_line_dedup_removes_long_near_duplicates_and_keeps_short_similar_lines(
    spark, tmp_path
):
    # Synthetic test data.
    template = f"{make_prose(1, 1)} {make_prose(2, 1)} %s {make_prose(3, 1)} {make_prose(4, 1)}"
    original = f"{template % 'anan'}\nTi."
    rows = [
        (1, original),
        (2, f"{template % 'it'}\nWh."),
        (3, f"{template % 'overwhelmingly'}\nTi."),
    ]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    cleaned = collect_sorted(
        queries.line_dedup(spark, str(tmp_path)), "doc_id", "text", "n_near_copies"
    )
    assert cleaned == [(1, original, 0), (2, "Wh.", 1), (3, "", 1)]


def test_suffix_dedup_matches_brute_force(spark, sample, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    assert collect_sorted(queries.suffix_dedup(spark, str(sample))) == [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in brute_force.deduplicate_passages(texts, 50)
    ]


def test_classifier_predicts_held_out_quality_without_label_leakage(
    spark, sample, tmp_path
):
    labels = pq.read_table(sample / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    flipped_labels = labels.quality.mask(held_out, 1 - labels.quality)
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")
    baseline, perturbed = (
        labels[held_out].merge(
            queries.quality_classifier(spark, str(data_dir)).toPandas()
        )
        for data_dir in (sample, tmp_path)
    )
    assert baseline.held_out.all() and baseline.score.tolist() == pytest.approx(
        perturbed.score.tolist()
    )
    recall_by_class = (
        (baseline.predicted == baseline.quality).groupby(baseline.quality).mean()
    )
    assert recall_by_class[1] >= 0.98 and recall_by_class[0] >= 0.9


def test_quality_rules_match_brute_force(spark, sample, texts):
    reference = (
        (doc_id, *brute_force.apply_quality_rules(text)) for doc_id, text in texts
    )
    expected = [
        (n, is_kept, len(t), sha256(t.encode()).hexdigest())
        for n, is_kept, t in reference
    ]
    result_df = queries.quality_rules(spark, str(sample))
    assert (
        collect_sorted(result_df, "doc_id", "kept", "clean_chars", "clean_sha256")
        == expected
    )


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample
):
    labels = pq.read_table(sample / "labels.parquet").to_pandas()
    results = labels.merge(queries.quality_rules(spark, str(sample)).toPandas())
    keep_rate = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.05


@pytest.mark.parametrize(
    "query",
    [
        queries.packing,
        queries.exact_dedup,
        queries.quality_classifier,
        queries.line_dedup,
        queries.quality_rules,
        queries.sharding,
        queries.source_mixing,
        queries.token_counts,
        queries.simhash_dedup,
        queries.suffix_dedup,
        queries.collocations,
    ],
)
def test_empty_corpus_returns_no_rows(spark, sample, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(sample / name).empty_table(), tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []

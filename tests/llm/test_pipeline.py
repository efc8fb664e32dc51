"""End-to-end tests of the five stages on synthetic data with spam, duplicates and near-duplicates."""

from collections import Counter
from itertools import batched

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    SCHEMA,
    make_prose,
    make_spam,
    table,
    tokenizer_file,
)

CLEAN_DOCS = [
    (100 + n, make_prose(100 + n, 3 + n % 40), f"source {n % 3}") for n in range(80)
]
SPAM_DOCS = [(200 + n, make_spam(n), "source 0") for n in range(20)]
LONG_TEXT = make_prose(300, 400)
DUPLICATE_DOCS = [
    (300, LONG_TEXT),
    (301, f"{LONG_TEXT} More."),
    (302, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
]


def write_corpus(data_dir, rows) -> str:
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + SPAM_DOCS]
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(table(rows), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input of each pipeline stage as an Arrow table."""
    captured = []

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, data_dir):
            captured.append(docs.toArrow())
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return captured


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path, inputs):
    data_dir = write_corpus(
        tmp_path, [*CLEAN_DOCS, *SPAM_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    )
    corpus_pipeline.write_training_shards(spark, data_dir, f"{data_dir}/shards")
    assert all(docs.column_names == SCHEMA.names for docs in inputs)
    _, filtered, exact_deduped, near_deduped, mixed = (
        Counter(docs["doc_id"].to_pylist()) for docs in inputs
    )
    clean_ids = {row[0] for row in CLEAN_DOCS}
    assert clean_ids <= filtered.keys() and not filtered.keys() & {
        row[0] for row in SPAM_DOCS
    }
    assert (
        filtered[101],
        exact_deduped[101],
        exact_deduped[100],
        exact_deduped[302],
        exact_deduped[9],
    ) == (2, 1, 0, 1, 2)
    assert (exact_deduped[301], near_deduped[301], near_deduped[300]) == (1, 0, 1)
    assert clean_ids - near_deduped.keys() == {100}
    assert (
        mixed.keys() <= near_deduped.keys()
        and max(mixed[doc_id] for doc_id in clean_ids) == 2
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    expected = Counter()
    for row in inputs[-1].to_pylist():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected.update((row["doc_id"], chunk) for chunk in batched(ids, 2048))
    for row in pq.read_table(tmp_path / "shards").to_pylist():
        *chunks, padding = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])
        )
        expected.subtract(zip(row["doc_ids"], map(tuple, chunks)))
        assert len(row["ids"]) == 4 * 2048 and not padding.any()
    assert not any(expected.values())


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, inputs):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
    assert len(inputs) == 5

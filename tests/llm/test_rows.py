"""Tests for filtering documents by key without shuffling their text."""

from pyspark.sql import functions as F

from loantape.llm.rows import doc_id, filter_documents_by_keys, text_hash
from loantape.session import temporary_settings
from loantape.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCS, SCHEMA, documents
from tests.support import exchanged_columns


def test_keeps_one_row_per_key_without_shuffling_text(spark):
    input_df = documents(
        spark, [*EDGE_CASE_DOCS, *[(99, "one of very many repeats")] * 5000]
    )
    keys_df = materialize(
        input_df.select(doc_id(), text_hash()).filter("NOT doc_id <=> 2"), "kept"
    )
    expected = {*EDGE_CASE_DOCS, (99, "one of very many repeats")} - {EDGE_CASE_DOCS[1]}
    for docs_df in (input_df, materialize(input_df.repartition(3), "documents")):
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            filtered_df = filter_documents_by_keys(docs_df, keys_df)
            assert exchanged_columns(filtered_df) == {"_file", "_block", "_mask"}
            actual = [(row.doc_id, row.text) for row in filtered_df.collect()]
        assert filtered_df.columns == SCHEMA.names
        assert set(actual) == expected and len(actual) == len(expected)


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    colliding_columns = dict.fromkeys(
        ("_metadata", "_file", "_row", "_block", "_mask", "_whole"), F.lit("own")
    )
    docs_df = materialize(
        documents(spark, EDGE_CASE_DOCS[:4]).withColumns(colliding_columns), "documents"
    )
    keys_df = docs_df.filter("doc_id = 3").select(doc_id(), text_hash())
    assert (
        filter_documents_by_keys(docs_df, keys_df).collect()
        == docs_df.filter("doc_id = 3").collect()
    )

"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from loantape.operators.skew import join_hot_keys
from loantape.plans import cleaning, extraction, performance
from loantape.session import temporary_settings
from tests.support import exchanged_columns, final_plan


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def count_shuffles(plan):
    return len(re.findall(r"[-:] Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        extraction.asset_records,
        extraction.submission_validation,
        extraction.loan_extract,
        extraction.dictionary_conformance,
        extraction.undeclared_tags,
        extraction.single_property_coverage,
    ],
)
def test_xml_is_parsed_once_in_jvm(spark, tables, query):
    plan = final_plan(query(spark, tables))
    assert plan.count("from_xml(") == 1
    assert not re.search("Python|MapInArrow|ExistingRDD", plan)


def test_roll_rates_shuffle_loans_only_for_cleaning_and_property_join(spark, tables):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(performance.delinquency_transitions(spark, tables))
    assert len(re.findall(r"Exchange hashpartitioning\(loan_id", plan)) == 2


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_loans,
        performance.loan_histories,
        performance.delinquency_spells,
        performance.modification_outcomes,
        performance.servicer_tenures,
        performance.realized_loan_yields,
    ],
)
def test_per_loan_queries_reuse_both_cleaning_shuffles(spark, tables, query):
    plan = final_plan(query(spark, tables))
    assert count_shuffles(plan) == 2
    assert "Partial" in plan.rpartition("Exchange")[2]


def test_unused_columns_are_pruned(spark, tables):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]",
        final_plan(performance.delinquency_rates(spark, tables)),
    )
    assert sorted(len(columns.split(",")) for columns in scans) == [2, 8]


def test_hot_key_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    with temporary_settings(spark, large_data_conf):
        joined_df = join_hot_keys(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in final_plan(joined_df.groupBy("key").sum("id", "count"))


def test_property_rows_are_aligned_without_shuffle(spark, tables):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "largest_tenant" not in exchanged_columns(
            cleaning.clean_properties(spark, tables)
        )

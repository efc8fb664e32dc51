"""Tests for filtering a stored table by file path and row index, compared with a plain filter."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loantape.session import temporary_settings
from loantape.sources import waves
from loantape.sources.scratch import stored_at
from loantape.sources.waves import (
    addressable,
    file_path,
    row_index,
    filter_by_positions,
)
from tests.support import exchanged_columns, corrupt_files, collect_sorted

ROWS, FILE_ROWS = 150_000, 70_000


@pytest.fixture
def table(spark, tmp_path):
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id", "'text ' || id body", "-id _row"
    )
    return stored_at(df, str(tmp_path / "a 100% table"), maxRecordsPerFile=FILE_ROWS)


def get_row_positions(df, condition: str):
    return df.filter(condition).select(file_path(), row_index())


@pytest.mark.parametrize("wave_masks", [2, waves.WAVE_MASKS])
def test_filter_by_positions_returns_each_row_once_for_any_wave_count(
    spark, table, monkeypatch, wave_masks
):
    monkeypatch.setattr(waves, "WAVE_MASKS", wave_masks)
    condition = f"id % 101 = 0 OR id % {FILE_ROWS} IN (1, 7, 8, 32767, 32768, 65535, 65536, 69999)"
    positions = get_row_positions(table, condition)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = filter_by_positions(table, positions.union(positions))
        assert not exchanged_columns(result) & {"body", "_whole"}
        assert result.columns == table.columns and collect_sorted(
            result
        ) == collect_sorted(table.filter(condition))
    materialized_waves = set(re.findall(r"/wave-\w+", " ".join(result.inputFiles())))
    assert len(materialized_waves) == (3 if wave_masks == 2 else 0)


def test_filter_by_positions_skips_files_without_matching_rows(spark, table, tmp_path):
    positions = stored_at(
        get_row_positions(table, "id IN (3, 5)"), str(tmp_path / "places")
    )
    corrupt_files(sorted(Path(tmp_path, "a 100% table").glob("part-*"))[1:])
    assert collect_sorted(filter_by_positions(table, positions), "body") == [
        ("text 3",),
        ("text 5",),
    ]
    assert filter_by_positions(table, positions.limit(0)).collect() == []


def test_addressable_materializes_only_when_rows_lack_unique_positions(spark, table):
    subset_df = table.filter("id < 3").select("id")
    assert addressable(subset_df) is subset_df
    exploded_df = subset_df.select(F.explode(F.array("id", "id")).alias("id"))
    for df in (exploded_df, subset_df.union(subset_df), spark.range(6)):
        result = addressable(df)
        assert (
            collect_sorted(result) == collect_sorted(df)
            and get_row_positions(result, "true").distinct().count() == 6
        )

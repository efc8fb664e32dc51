"""Test how scans of filing texts are split into input partitions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loantape.operators import assets
from loantape.plans import extraction, runs
from loantape.session import get_core_count


@pytest.mark.parametrize(
    "query", [runs.loan_panel_build, extraction.portfolio_property_panel]
)
def test_parsing_uses_multiple_splits_per_core(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    def count_splits() -> int:
        return spark.read.parquet(str(tmp_path)).rdd.getNumPartitions()

    def validate_spy(*args):
        split_counts.add(count_splits())
        return original_validate(*args)

    num_files = 3 * get_core_count(spark) + 1
    original_validate = assets.validate_submissions
    split_counts = set()
    for file_no in range(num_files):
        pq.write_table(pa.table({"body": ["text"]}), tmp_path / f"{file_no}.parquet")
    monkeypatch.setattr(assets, "validate_submissions", validate_spy)
    assert not query(spark, str(awkward_dir)).isEmpty()
    assert split_counts == {num_files} and count_splits() < num_files

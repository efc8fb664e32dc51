"""Tests for the limits that bound Python worker memory in streaming queries."""

from types import SimpleNamespace

import pandas as pd
import pyarrow as pa

from loantape.streaming.runner import StreamHome
from loantape.streaming.standing import _update_loan_state


def test_stream_limits_arrow_batch_size(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"length": [len(batch)]}) for batch in batches)

    input_dir = str(tmp_path / "inbox")
    output_rows = []
    spark.range(2500, numPartitions=1).write.parquet(input_dir)
    stream = (
        spark.readStream.schema("id bigint")
        .parquet(input_dir)
        .mapInArrow(get_batch_sizes, "length long")
    )
    workspace = StreamHome(spark, str(tmp_path / "home"))
    workspace.start(
        stream, lambda batch_df, _: output_rows.extend(batch_df.collect())
    ).awaitTermination()
    assert [row.length for row in output_rows] == [1000, 1000, 500]


def test_unchanged_loan_still_counts_towards_next_flush():
    state = SimpleNamespace(exists=True, get=(["january\t2\t100\tamended"],))
    stale_reports = pd.DataFrame({"line": ["january\t1\t100\toriginal"]})
    (result,) = _update_loan_state(dict, ("loan a",), [stale_reports], state)
    assert result["line"].tolist() == [""]

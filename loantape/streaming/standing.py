"""Track the latest report per loan and period in Spark's state store, and emit a changelog.

State is keyed by loan, with one entry per reporting period, so a micro-batch only reads the history
of the loans it contains. Spark serializes each report to a line of text and deserializes the
output. Python only compares the serialized lines, so it cannot alter a value.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from loantape.operators.cleaning import ReportColumns
from loantape.sources.shipping import ship_package
from loantape.streaming.tables import DELETED_COLUMN

# Each column adds per-loan Python overhead, so fields share one line. The JSON has no raw tabs.
_TAB = "\t"
_LOAN, _NOTICE = "loan ", "notice "

# Encode dates and timestamps as numbers in JSON, so formats and time zones cannot affect them.
_NUMERIC_CODECS = {
    DateType(): ("int", F.unix_date, F.date_from_unix_date),
    TimestampType(): ("bigint", F.unix_micros, F.timestamp_micros),
}


class Report(NamedTuple):
    """A period's latest report: filing-order sort key, and any view input (`mark`) and JSON row."""

    rank: str
    mark: str
    row: str


# Maps a loan's reports by period to (serialized row, support) pairs, under keys the view chooses.
View = Callable[[Mapping[str, Report]], Mapping[str, tuple[str, int]]]


def stream_view_changes(
    reports: DataFrame,
    columns: ReportColumns,
    view_input: Column,
    view: View,
    is_notice: Column | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes that a stream of reports makes to a per-loan `view`.

    The output has the input columns plus `support`, as computed by the view, and `is_deleted`.
    `view_input` is the only report value the view may inspect, exposed as `Report.mark`. A report
    with a null `view_input` still supersedes older reports, but is never emitted. Rows matching
    `is_notice` belong to no loan and are passed through.
    """
    ship_package(reports.sparkSession)
    row_json = _serialize_row(reports.schema)
    is_notice = F.lit(False) if is_notice is None else is_notice
    notice_key = F.concat(F.lit(_NOTICE), F.sha2(row_json, 256))
    key = F.when(is_notice, notice_key).otherwise(
        F.concat_ws("", F.lit(_LOAN), columns.loan)
    )
    period = _serialize_row(reports.select(*columns.period).schema)
    sort_key = F.concat(
        *(_encode_sort_key(reports.schema[name]) for name in columns.order)
    )
    fields = F.array(
        period,
        sort_key,
        view_input.cast("string"),
        F.when(is_notice | view_input.isNotNull(), row_json),
    )
    lines = reports.select(key, period, F.array_join(fields, _TAB, ""))
    changes = (
        deduplicate_before_shuffle(
            lines.toDF("key", "period", "line"), ["key", "period"], "line"
        )
        .drop("period")
        .groupBy("key")
        .applyInPandasWithState(
            partial(_update_loan_state, view),
            outputStructType="line string",
            stateStructType="lines array<string>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return _deserialize_rows(changes.where(F.col("line") != ""), reports.schema)


def deduplicate_before_shuffle(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate a stream map-side, which stateful operators do not do before their shuffle.

    Keeps the last row per key in each Arrow batch, so heavily duplicated keys do not skew one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(order_by)
            indexed_keys = pa.table(sorted_batch.select(key)).append_column(
                "place", [np.arange(len(batch))]
            )
            last_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("place", "max")]
            )
            yield sorted_batch.take(last_indices["place_max"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _update_loan_state(
    view: View, key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    new_reports = _parse_reports(
        line for chunk in chunks for line in chunk["line"].tolist()
    )
    if key[0].startswith(_NOTICE):
        changes = {(report.row, 0, False) for _, report in new_reports}
    else:
        changes = _changes(view, new_reports, state)
    # Emit at least one line per loan: Spark buffers state in Python until an output batch is full.
    yield pd.Series(
        [_TAB.join(map(str, change)) for change in changes] or [""]
    ).to_frame("line")


def _parse_reports(lines: Iterable[str]) -> Iterator[tuple[str, Report]]:
    return (
        (period, Report(*fields))
        for period, *fields in (line.split(_TAB) for line in lines)
    )


def _changes(
    view: View, new_reports: Iterable[tuple[str, Report]], state: GroupState
) -> list[tuple]:
    previous = dict(_parse_reports(state.get[0] if state.exists else ()))
    latest = dict(previous)
    for period, report in new_reports:
        if period not in latest or latest[period].rank < report.rank:
            latest[period] = report
    if latest == previous:
        return []
    state.update(([_TAB.join((period, *report)) for period, report in latest.items()],))
    before, after = view(previous), view(latest)
    return [
        *(
            (*view_row, False)
            for key, view_row in after.items()
            if before.get(key) != view_row
        ),
        *((*view_row, True) for key, view_row in before.items() if key not in after),
    ]


def _get_numeric_codec(field: StructField) -> tuple[str, Callable, Callable]:
    return _NUMERIC_CODECS.get(
        field.dataType, (field.dataType.simpleString(), F.col, F.col)
    )


def _encode_sort_key(field: StructField) -> Column:
    """Encode a date or integer as an order-preserving 16-digit hex string, with nulls first."""
    unsigned = (
        _get_numeric_codec(field)[1](field.name).cast("bigint").bitwiseXOR(-(2**63))
    )
    return F.lpad(F.coalesce(F.hex(unsigned), F.lit("")), 16, "0")


def _serialize_row(schema: StructType) -> Column:
    values = (
        _get_numeric_codec(f)[1](f.name).alias(f"_{n}") for n, f in enumerate(schema)
    )
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})


def _deserialize_rows(changes: DataFrame, schema: StructType) -> DataFrame:
    json_schema = ", ".join(
        f"_{n} {_get_numeric_codec(field)[0]}" for n, field in enumerate(schema)
    )
    values = (
        _get_numeric_codec(f)[2](f"row._{n}").alias(f.name)
        for n, f in enumerate(schema)
    )
    row_json, support, is_deleted = (
        F.split_part("line", F.lit(_TAB), F.lit(n)) for n in (1, 2, 3)
    )
    return changes.withColumn(
        "row", F.from_json(row_json, json_schema, {"mode": "FAILFAST"})
    ).select(
        *values,
        support.cast("bigint").alias("support"),
        is_deleted.cast("boolean").alias(DELETED_COLUMN),
    )

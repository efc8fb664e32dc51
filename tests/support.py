"""Helpers for comparing results."""

import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loantape.sources.tables import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in a sort order that tolerates small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_key, [
            f"{value or 0:.6g}" for value, is_float in zip(row, float_mask) if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns in order and the same rows in any order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def exchanged_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that the query plan shuffles or broadcasts."""
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) \w*Exchange\nInput \[\d+]: (.*)", explain_output.getvalue()
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def get_mtimes(root: Path, pattern: str) -> dict[Path, int]:
    """Return the modification time of each file matching `pattern`. At least one must match."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in root.glob(pattern) if path.is_file()
    }
    assert mtimes
    return mtimes


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so that any job that reads them fails."""
    assert [path.write_bytes(b"x" * path.stat().st_size) for path in files]

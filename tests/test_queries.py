"""Test the registered queries on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loantape.plans.registry import discover_queries
from loantape.plans.sql import has_statement, load_statement
from loantape.sources.tables import SCHEMAS
from tests import builders as build
from tests.support import assert_same_rows, connect

QUERIES = discover_queries()
DATASETS = ("sample", "awkward", "empty")
# Maps each query with free-text output to the SQL statement that specifies its other columns.
PARTIALLY_SPECIFIED_QUERIES = {
    "failed_filing_log": "failed_filings",
    "submission_faults": "located_faults",
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    empty_tables = dict.fromkeys(SCHEMAS, ()) | {
        "data_dictionary": build.dictionary_rows()
    }
    build.write_tables(empty_dir, **empty_tables)
    return {"sample": data_root / "sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as planning dominates runtime."""

    def run_query(name, inputs):
        return QUERIES[name](spark, str(folders[inputs])).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PARTIALLY_SPECIFIED_QUERIES)
@pytest.mark.parametrize("inputs", DATASETS)
def test_failures_match_sql_and_include_details(results, folders, name, inputs):
    failures = results[name, inputs].result()
    expected = (
        connect(folders[inputs])
        .sql(load_statement(PARTIALLY_SPECIFIED_QUERIES[name]))
        .to_arrow_table()
    )
    assert_same_rows(failures.select(expected.column_names), expected)
    assert all(failures["detail"].to_pylist())


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not has_statement(name) and name not in PARTIALLY_SPECIFIED_QUERIES
    ],
)
@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_query_without_sql_handles_edge_case_and_empty_inputs(results, name, inputs):
    assert (results[name, inputs].result().num_rows == 0) == (inputs == "empty")

"""Job 5: concatenate the per-trust tables into combined tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.sources.ordered import add_row_number_in_stored_order
from loantape.sources.panel_store import CombinedStore, TrustStore


def combine_trusts(trust_store: TrustStore, combined_store: CombinedStore) -> None:
    """Write each combined table ordered by CIK, preserving the row order within each trust.

    The per-trust files are already sorted, so they are concatenated using their row counts.
    """
    combined_store.write({name: trust_store.read(name) for name in trust_store.schemas})


def get_row_positions(combined_store: CombinedStore) -> DataFrame:
    """Union the combined tables, adding `table_name` and `row_no` (stored position within a trust)."""

    def read_with_row_numbers(table_name: str) -> DataFrame:
        df = add_row_number_in_stored_order(
            combined_store.read(table_name),
            [combined_store.trust_column(table_name)],
            "row_no",
        )
        return df.withColumn("table_name", F.lit(table_name))

    dfs = map(read_with_row_numbers, combined_store.schemas)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

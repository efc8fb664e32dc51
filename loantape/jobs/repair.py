"""Write a monthly panel with gaps and invalid values repaired, plus a log of every change."""

from functools import partial

from pyspark.sql import DataFrame

from loantape.analytics.repair import repair_log, repair_monthly_panel, repaired_panel
from loantape.session import run_concurrently
from loantape.sources.outputs import CommitMarker, write_parquet
from loantape.sources.scratch import materialized


def write_repaired_panel(monthly_panel: DataFrame, folder: str) -> DataFrame:
    """Overwrite `repaired_months` and `repair_log`, and return `repaired_months` as written."""
    spark = monthly_panel.sparkSession
    tables = {
        "repaired_months.parquet": repaired_panel,
        "repair_log.parquet": repair_log,
    }
    with (
        materialized(repair_monthly_panel(monthly_panel), "repaired") as repaired,
        CommitMarker(spark, folder, "repair").writing(tables),
    ):
        writes = (
            partial(write_parquet, build(repaired), f"{folder}/{name}")
            for name, build in tables.items()
        )
        return run_concurrently(spark, *writes)[0]

"""Build a separate set of panels that also includes the valid loans from quarantined filings.

The output folder contains per-trust `loan` and `prop` tables, with recovered rows flagged as
`salvaged`, and a `failed` table listing each invalid fragment and its failure reason.
`fragments.parquet` records the outcome of every fragment.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantape.jobs.panels import PanelTables
from loantape.operators import salvage
from loantape.operators.panels import PANEL_REPORT_COLUMNS, OrderedRows
from loantape.session import run_concurrently
from loantape.sources import filesystem
from loantape.sources.outputs import write_parquet
from loantape.sources.panel_store import TrustStore
from loantape.sources.scratch import materialize, scratch_scope

_QUARANTINE_SCHEMA = """
    cik string, entry_no bigint, accession string, fragment_pos int, reason string, detail string
"""


def salvage_filings(source: PanelTables, folder: str) -> DataFrame:
    """Overwrite the salvaged tables in `folder` and return each fragment's outcome as written.

    Only the filings listed in the stored failure table are reread. The source tables are not
    modified.
    """
    spark = source.store.spark
    dictionary = source.dictionary
    if filesystem.qualify_path(spark, folder) == filesystem.qualify_path(
        spark, source.store.folder
    ):
        raise FileExistsError(
            f"{folder} holds the ordinary tables, which must stay as they are."
        )
    schemas = {
        "loan": dictionary.schema("loan").add(salvage.SALVAGED, "boolean"),
        "prop": dictionary.schema("property").add(salvage.SALVAGED, "boolean"),
        "failed": StructType.fromDDL(_QUARANTINE_SCHEMA),
    }
    store = TrustStore(spark, folder, schemas)
    failure_keys = source.store.read("failed", columns=["cik", "entry_no"])
    with scratch_scope(spark):
        filings = source.records.filings()
        failed = materialize(
            filings.join(failure_keys, ["cik", "entry_no"], "left_semi"), "failed"
        )
        extract_fn = partial(salvage.extract_fragments, dictionary=dictionary)
        fragments = materialize(source.raw.parsed(failed, extract_fn), "fragments")
        extracts = source.records.extracts()
        tables, retained = salvage.build_salvaged_tables(
            filings, extracts, failed, fragments
        )
        existing_keys = source.store.read("loan", columns=PANEL_REPORT_COLUMNS.key)
        outcomes = salvage.classify_fragments(
            failed, fragments, retained, existing_keys
        )
        with store.writing():
            outcomes = write_parquet(outcomes, f"{folder}/fragments.parquet")
            invalid_fragments = outcomes.filter(F.isnotnull("reason"))
            tables["failed"] = OrderedRows(
                invalid_fragments, ("entry_no", "fragment_pos")
            )
            writes = (
                partial(store.replace, name, t.rows, t.order)
                for name, t in tables.items()
            )
            run_concurrently(spark, *writes)
    return outcomes

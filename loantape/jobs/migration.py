"""Migrate the stored per-trust tables to an updated data dictionary.

The dictionary also defines which numeric fields must parse, so filings may start or stop failing,
which changes which rows of other filings are retained. All trusts are therefore cleaned again. Raw
filings are reparsed only where the change requires it:

- added or retyped tag: all filings except those that are invalid under every dictionary;
- dropped or reordered variables: only filings that failed on an unparseable number.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.jobs.panels import PanelTables
from loantape.session import exact_case
from loantape.sources.dictionary import SHEETS, DataDictionary, DictionaryChange
from loantape.sources.outputs import IncompleteOutput
from loantape.sources.panel_store import panel_schemas
from loantape.sources.scratch import materialize, scratch_scope
from loantape.sources.tables import empty_table

log = logging.getLogger(__name__)


def migrate_panels(source: PanelTables, dictionary: DataDictionary) -> PanelTables:
    """Migrate the stored tables to match a full rebuild with `dictionary`, and return them.

    Rerunning with the same dictionary is a no-op, or finishes the migration if it was interrupted.
    """
    store = replace(
        source.store, schemas=panel_schemas(dictionary, list(source.store.schemas))
    )
    target = PanelTables(source.raw, dictionary, store, source.waves)
    changes = dictionary.changes_since(source.dictionary)
    if (
        store.schemas == source.store.schemas
        and not changes
        and source.store.is_whole()
    ):
        return target
    log.info("Migrating for %s", changes or "another order, or after a stop")
    with scratch_scope(store.spark):
        filings = source.records.filings()
        reusable = _get_reusable_extracts(source, changes).to(
            target.records.extract_schema
        )
        with exact_case():
            reparsed = target.extract(filings.join(reusable, "accession", "left_anti"))
            # Materialize first because the extracts are read from the table they overwrite.
            extracts = materialize(reusable.unionByName(reparsed), "migrated-extracts")
        with store.writing():
            target.records.replace_extracts(extracts)
            target.write_tables(filings)
    return target


def _get_reusable_extracts(
    source: PanelTables, changes: list[DictionaryChange]
) -> DataFrame:
    """Return the stored extracts that reparsing would not change, apart from dropped variables."""
    try:
        extracts = source.records.extracts()
    except IncompleteOutput:
        extracts = empty_table(source.store.spark, source.records.extract_schema)
    is_permanent_failure = F.col("reason") != "bad_numeric"
    if any(change.needs_parsing for change in changes):
        return extracts.filter(is_permanent_failure).drop(*SHEETS)
    return extracts.filter(is_permanent_failure | F.isnull("reason"))

"""Job 2: filter the asset index to commercial mortgage (CMBS) deals."""

import logging
from collections.abc import Sequence

from pyspark.sql import functions as F

from loantape import rules
from loantape.operators import deals
from loantape.session import run_concurrently
from loantape.sources.archive import Archive
from loantape.sources.index_store import ASSET_INDEX, CMBS_INDEX, IndexStore
from loantape.sources.outputs import write_parquet
from loantape.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def build_cmbs_index(
    source: IndexStore,
    archive: Archive,
    target: IndexStore,
    keywords: Sequence[str] = rules.VEHICLE_KEYWORDS,
    reuse_verdicts: bool = False,
) -> dict[str, int]:
    """Write the CMBS index, each deal's classification, and the excluded deals with their `outcome`.

    With `reuse_verdicts`, the archive is queried only for deals that are new, have a newer filing
    or were previously unavailable. Returns the total, available, CMBS and excluded deal counts.
    """
    candidates_df = deals.drop_vehicle_entries(source.read(ASSET_INDEX), keywords)
    with scratch_scope(target.spark):
        if reuse_verdicts:
            classified_df = deals.reclassify_deals(
                candidates_df, target.verdicts(), archive
            )
        else:
            classified_df = deals.classify_deals(candidates_df, archive).withColumn(
                "retested", F.lit(True)
            )
        verdicts_df = target.write_verdicts(classified_df)
    excluded_df = verdicts_df.filter(deals.is_excluded_deal()).select(
        "cik", "company_name", "file_name", deals.outcome().alias("outcome")
    )
    summary, *_ = run_concurrently(
        target.spark,
        lambda: deals.summarize_classification(verdicts_df).first().asDict(),
        lambda: target.write(
            deals.cmbs_entries(candidates_df, verdicts_df), {CMBS_INDEX: F.lit(True)}
        ),
        lambda: write_parquet(excluded_df, f"{target.folder}/excluded_deals.parquet"),
    )
    log.info("Classified deals: %s", summary)
    return summary

"""Look up filing texts by accession, broadcasting the keys to avoid shuffling the texts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loantape.functions.filings import has_cmbs_marker
from loantape.session import get_core_count, temporary_settings
from loantape.sources.tables import empty_table
from loantape.sources.waves import Located, file_path, process_waves

# Maximum lookup rows per wave. The rows are narrow, so this caps a broadcast at about 200 MB.
WAVE_KEYS = 1_000_000

# Decoding a file costs about a sixteenth as much as parsing its filings.
_MAX_SLICES = 16
_SPLITS_PER_CORE = 8


class TextSource(Protocol):
    """A source of filing texts, with at most one text per `accession`."""

    def waves(self, lookup_df: DataFrame) -> list[DataFrame]:
        """Inner join the lookup rows to their text as `body`, returning one or more waves.

        Other texts are filtered out in the scan stage. Pass the result to `process_waves`.
        """

    def marked(self, lookup_df: DataFrame, markers: Sequence[str]) -> DataFrame:
        """Return all lookup rows with a `has_marker` flag, which is null if the text is missing."""


def text_schema(lookup_df: DataFrame) -> StructType:
    """Return the schema that `TextSource.waves` produces for `lookup_df`."""
    return lookup_df.schema.toNullable().add("body", StringType())


@dataclass(frozen=True)
class TextTable:
    """`TextSource` backed by a stored table of `accession` and `body`, with any file layout.

    A scan of only the accession column finds the file that holds each requested text. The keys
    are then broadcast in waves of bounded size, each joined to a scan of only the files it
    references. For frequent lookups, or billions of texts, copy the table into a `FilingPack`.
    """

    table: DataFrame

    def waves(self, lookup_df: DataFrame) -> list[DataFrame]:
        waves = [
            _join_texts(keys, _slice_splits(texts.dropna()))
            for keys, texts in self._shares(self._located(lookup_df, "inner"))
        ]
        return waves or [empty_table(lookup_df.sparkSession, text_schema(lookup_df))]

    def marked(self, lookup_df: DataFrame, markers: Sequence[str]) -> DataFrame:
        def add_marker_flag(df: DataFrame) -> DataFrame:
            has_marker = F.when(
                F.isnotnull("body"), has_cmbs_marker(F.col("body"), markers)
            )
            return df.select(*lookup_df.columns, has_marker.alias("has_marker"))

        located = self._located(lookup_df, "left")
        unmatched_df = add_marker_flag(
            located.rows.filter(F.isnull("_file")).to(text_schema(lookup_df))
        )
        waves = list(starmap(_join_texts, self._shares(located)))
        return (
            process_waves(waves, add_marker_flag).union(unmatched_df)
            if waves
            else unmatched_df
        )

    def _located(self, lookup_df: DataFrame, how: str) -> Located:
        """Join each lookup row to the `_file` that holds its text, and materialize the result."""
        located_df = lookup_df.join(
            self.table.select("accession", file_path()), "accession", how
        )
        return Located.store(located_df.select(*lookup_df.columns, "_file"), WAVE_KEYS)

    def _shares(self, located: Located) -> Iterator[tuple[DataFrame, DataFrame]]:
        for keys, texts in located.shares(self.table):
            yield keys.drop("_file"), texts.select("accession", "body")


def _join_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(F.broadcast(keys), "accession").select(*keys.columns, "body")


def _slice_splits(texts: DataFrame) -> DataFrame:
    """Divide each input split among several tasks by hash if there are fewer splits than cores."""
    num_splits = max(texts.rdd.getNumPartitions(), 1)
    num_slices = min(ceil(get_core_count(texts.sparkSession) / num_splits), _MAX_SLICES)
    slice_id = F.pmod(F.xxhash64("accession"), F.lit(num_slices))
    return reduce(
        DataFrame.union, (texts.filter(slice_id == i) for i in range(num_slices))
    )


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily give scans several splits per core, unless the session sets its own minimum.

    Spark targets one split per core and often creates a few more. Each can take minutes to parse,
    so those stragglers would leave all other cores idle.
    """
    config_key = "spark.sql.files.minPartitionNum"
    min_splits = spark.conf.get(config_key, None) or str(
        _SPLITS_PER_CORE * get_core_count(spark)
    )
    with temporary_settings(spark, {config_key: min_splits}):
        yield


def repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition a table of texts across all cores if it has fewer partitions than cores.

    Filings compress about 40x, so a few small files can take minutes to parse. A table with
    enough partitions is returned unchanged.
    """
    num_cores = get_core_count(texts.sparkSession)
    if texts.rdd.getNumPartitions() >= num_cores:
        return texts
    return texts.repartition(num_cores, *texts.drop("body").columns)

"""Select large rows from a stored table without shuffling them.

Lookup rows are first mapped to the table's files. They are then broadcast in batches of bounded
size, called waves, each joined to a scan of only the files it references. The same strategy works
for any number of lookup rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize, scratch_path, stored_at

# Each bitmap takes 4 KB and covers 32,768 rows, so a wave holds at most 64 MB of bitmaps.
WAVE_MASKS = 16_384


def file_path() -> Column:
    """Return the path of each row's source file as `_file`."""
    return F.col("_metadata.file_path").alias("_file")


def row_index() -> Column:
    """Return each row's zero-based index within its Parquet file as `_row`."""
    return F.col("_metadata.row_index").alias("_row")


@dataclass(frozen=True)
class Located:
    """Narrow lookup `rows` that each reference a `_file`, stored in part files that fit a wave."""

    rows: DataFrame
    wave_size: int

    @classmethod
    def store(cls, df: DataFrame, wave_size: int) -> "Located":
        """Materialize `df`. Rows with a null `_file` are stored too, but belong to no wave."""
        clustered_df = df.hint("rebalance", "_file").sortWithinPartitions("_file")
        path = scratch_path(df.sparkSession, "located")
        return cls(
            stored_at(clustered_df, path, maxRecordsPerFile=wave_size), wave_size
        )

    def shares(self, scan_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield each wave's lookup rows, and `scan_df` pruned to the files they reference."""
        lookup_df = self.rows.dropna(subset="_file")
        # Safe to collect: the driver already holds these file names in the scans' file listings.
        parts_df = lookup_df.groupBy(file_path().alias("name")).agg(
            F.count("*").alias("size"), F.collect_set("_file").alias("files")
        )
        for wave in self._filled(parts_df.collect()):
            data_files = sorted({name for part in wave for name in part.files})
            yield (
                lookup_df.filter(file_path().isin([part.name for part in wave])),
                scan_df.filter(file_path().isin(data_files)),
            )

    def _filled(self, parts: Sequence[Row]) -> list[list[Row]]:
        waves, remaining_capacity = [], 0
        for part in sorted(parts):
            if part.size > remaining_capacity:
                waves.append([])
                remaining_capacity = self.wave_size
            waves[-1].append(part)
            remaining_capacity -= part.size
        return waves


def process_waves(
    waves: Sequence[DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each wave and union the results.

    Each result is materialized before the next wave starts. The last wave stays lazy.
    """
    *earlier_waves, last_wave = waves
    result_dfs = [materialize(transform(wave), "wave") for wave in earlier_waves]
    return reduce(DataFrame.union, result_dfs, transform(last_wave))


def addressable(df: DataFrame) -> DataFrame:
    """Ensure every row has a unique `file_path` and `row_index`, materializing `df` if needed."""
    try:
        positions_df = df.select(file_path(), row_index())
    except AnalysisException:
        return materialize(df, "addressable")
    # A join or generator can give several output rows the position of a single stored row.
    is_distinct = F.bitmap_count(_mask()) == F.count("*")
    blocks_df = positions_df.groupBy("_file", _block()).agg(
        is_distinct.alias("is_distinct")
    )
    return (
        df
        if blocks_df.filter("NOT is_distinct").isEmpty()
        else materialize(df, "addressable")
    )


def filter_by_positions(scan_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows of an `addressable` table at the given `_file` and `_row`, once each.

    Positions are broadcast as bitmaps, so a single wave can cover half a billion rows.
    """
    bitmaps_df = positions_df.groupBy("_file", _block()).agg(_mask().alias("_mask"))
    hex_byte = F.hex(F.substring("_mask", F.shiftright(_row_bit_position(), 3) + 1, 1))
    is_selected = (
        F.getbit(F.conv(hex_byte, 16, 10).cast("int"), _row_bit_position() % 8) == 1
    )
    waves = [
        wave_scan_df.select(F.struct("*").alias("_whole"), file_path(), row_index())
        .withColumn("_block", _block())
        .join(F.broadcast(wave_bitmaps_df), ["_file", "_block"])
        for wave_bitmaps_df, wave_scan_df in Located.store(
            bitmaps_df, WAVE_MASKS
        ).shares(scan_df)
    ]
    if not waves:
        return scan_df.limit(0)
    return process_waves(waves, lambda df: df.filter(is_selected).select("_whole.*"))


def semi_join_by_position(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left semi join that shuffles only each row's join key and position."""
    scan_df = addressable(df)
    positions_df = scan_df.select(*key, file_path(), row_index())
    return filter_by_positions(
        scan_df, join_hot_keys(positions_df, keys_df.select(*key), key, "left_semi")
    )


def _block() -> Column:
    return F.bitmap_bucket_number(F.col("_row") + 1).alias("_block")


def _row_bit_position() -> Column:
    return F.bitmap_bit_position(F.col("_row") + 1).cast("int")


def _mask() -> Column:
    return F.bitmap_construct_agg(_row_bit_position())

"""Match each line to an earlier one within an edit distance threshold, using only built-in functions.

This follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). A line
that allows k edits is split into k + 1 segments, so any similar line contains one of them unchanged
near its original position. Lines of similar length form a length class and share split points, and
segments are indexed by class and segment number. Each line probes the indexes of its own class and
of shorter classes with the substrings that could match. The probes for one segment overlap in a
window, and adjacent windows are shuffled as a single substring that is expanded after the shuffle.

Each line needs only one match, so it is first compared with the earliest candidate across all its
keys. Unmatched lines are then compared with each key's earliest line and with growing samples of
its posting list, until the list is exhausted. A cluster of near duplicates therefore costs about
one comparison per line, and no match is missed. Dissimilar lines that share a segment are pruned by
their sketches before any text is joined in, and a pair that shares several segments is emitted once.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm import crowd_filters
from loantape.llm.edit_distance import bounded_edit_distances
from loantape.llm.runtime import store, stored_result
from loantape.operators.barrier import select_with_barrier
from loantape.operators.pairs import tiled_join
from loantape.operators.skew import first_per_key, join_hot_keys
from loantape.session import get_core_count, get_task_count, temporary_settings
from loantape.sources.waves import semi_join_by_position

# Factor by which the sample of each key's posting list grows on each pass.
GROWTH = 32
# Approximate number of candidates per batch. A batch shares the line's match masks.
BATCH_SIZE = 64
# Segments per slice of the index for one class and segment number. A task holds under two slices.
SLICE = 1_000_000

_PAIR_KEY = ["line_id", "other_line_id"]
# Both join sides are partitioned by task alone and must not be reshuffled on the probe key.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _EditBudget:
    """Maps a line length to its allowed edits and to the length class that sets its split points."""

    max_edits: int
    chars_per_edit: int

    def edits(self, length: Column) -> Column:
        if not self.chars_per_edit:
            return F.lit(self.max_edits)
        return F.least(
            F.floor(length / self.chars_per_edit), F.lit(self.max_edits)
        ).cast("int")

    def length_class(self, length: Column) -> Column:
        """Return the minimum length of the class. All lengths in a class allow the same edits.

        Wider classes need fewer probes but yield more false positives, so width grows with edits.
        """
        edits = self.edits(length)
        width = F.greatest(F.shiftright(edits * edits, 3), F.lit(1))
        return length - (length - edits * self.chars_per_edit) % width


@stored_result
def earlier_matches(
    lines: DataFrame, max_edits: int, chars_per_edit: int = 0
) -> DataFrame:
    """Match each line to one with a smaller `line_id` within `max_edits` code point edits.

    Returns `line_id`, `other_line_id` and `distance`, with at most one match per line. The shorter
    line must also have at least `chars_per_edit` code points per edit. `lines` must be a
    materialized table with a unique `line_id` and a non-null `line`.
    """
    if chars_per_edit < 0:
        raise ValueError("The characters per edit may not be negative.")
    allowance = _EditBudget(max_edits, chars_per_edit)
    distances = bounded_edit_distances(F.col("line"), F.col("others"), max_edits)
    probes, postings = _build_probes_and_postings(lines, allowance)
    candidate_ids = postings.select("line_id").distinct()
    filtered_lines = semi_join_by_position(
        lines.select("line_id", "line"), candidate_ids, ["line_id"]
    )
    candidate_lines = store(filtered_lines, "suspects")
    sketches = store(crowd_filters.sketches(candidate_lines), "sketches")

    initial_pairs = store(
        _find_initial_candidates(probes, sketches, allowance), "candidates"
    )
    checked_pairs = store(
        first_per_key(initial_pairs, ["line_id"], ["other_line_id"]), "candidates"
    )
    matches = _verified(checked_pairs, candidate_lines, distances)

    def filter_unmatched(df: DataFrame) -> DataFrame:
        return df.join(matches, "line_id", "left_anti")

    probes = store(filter_unmatched(probes.filter("has_more")), "unsettled")
    lots = range(GROWTH)
    probed_postings = join_hot_keys(
        postings, probes.select("key", "size").distinct(), "key"
    )
    indexed_lines = store(_with_sketch_and_keys(probed_postings, sketches), "answering")
    probe_lines = store(_with_sketch_and_keys(probes, sketches), "asking")
    while True:
        pairs = _further_candidates(probe_lines, indexed_lines, lots, allowance)
        pairs = pairs.join(initial_pairs, _PAIR_KEY, "left_anti")
        if lots.start == 0:
            pairs = pairs.union(
                filter_unmatched(initial_pairs).join(
                    checked_pairs, _PAIR_KEY, "left_anti"
                )
            )
        matches = matches.union(
            _verified(store(pairs, "candidates"), candidate_lines, distances)
        )
        probe_lines = store(
            filter_unmatched(probe_lines.filter(F.array_max("sizes") > lots.stop)),
            "asking",
        )
        if probe_lines.isEmpty():
            return matches
        lots = range(lots.stop, lots.stop * GROWTH)


def _ascii_bytes_or_null(text: str) -> Column:
    """Return the text as binary if every character is a single byte, otherwise null."""
    return F.when(
        F.length(text) == F.octet_length(text), F.col(text).cast("binary")
    ).alias("plain")


def _part(text: str, start: Column, length: Column) -> Column:
    """Return a substring as binary, using the `plain` bytes if available to avoid a UTF-8 scan."""
    from_bytes, from_string = (
        F.substring(source, start + 1, length) for source in ("plain", text)
    )
    return F.coalesce(from_bytes, from_string.cast("binary"))


@dataclass(frozen=True)
class _Window:
    """The offset (`own`) and `width` of a line's segment, and the range the line probes for it."""

    own: Column
    width: Column
    start: Column
    end: Column

    @classmethod
    def on(cls, number: Column) -> "_Window":
        """Build a segment's window from the `length`, `shorter`, `base` and `edits` columns.

        Half of the segments are anchored to each end of the line. It is enough to find an unchanged
        segment with no more edits than segments between it and its end, which bounds how far it
        can have shifted inward or outward.
        """
        length, length_diff, base, edits = map(
            F.col, ("length", "shorter", "base", "edits")
        )
        is_left = 2 * number <= edits
        inward_shift = F.least(number, edits - number)
        outward_shift = F.least(inward_shift, edits - inward_shift - length_diff)
        boundaries = (base.cast("long") * n / (edits + 1) for n in (number, number + 1))
        segment_start, segment_end = (boundary.cast("int") for boundary in boundaries)
        offset = segment_start + F.when(is_left, 0).otherwise(length - base)
        width = segment_end - segment_start
        start = F.greatest(
            offset - F.when(is_left, outward_shift).otherwise(inward_shift), F.lit(0)
        )
        return cls(
            offset,
            width,
            start,
            offset + width + F.when(is_left, inward_shift).otherwise(outward_shift),
        )


def _explode_length_classes(lines: DataFrame, allowance: _EditBudget) -> DataFrame:
    """Return one row per line and probed class (`base`), with the length difference (`shorter`)."""
    length_diff = F.col("shorter")
    base = F.col("base")
    other_length = F.col("length") - length_diff
    # Probe each class only once, using its length closest to the line's.
    is_nearest = (length_diff == 0) | (allowance.length_class(other_length + 1) != base)
    return (
        lines.select(
            "line_id",
            "line",
            _ascii_bytes_or_null("line"),
            F.length("line").alias("length"),
        )
        .withColumn("shorter", F.explode(F.lit(list(range(allowance.max_edits + 1)))))
        .withColumn("base", allowance.length_class(other_length))
        .filter(
            (other_length >= 0)
            & (length_diff <= allowance.edits(other_length))
            & is_nearest
        )
    )


def _key(text: str, shift: Column) -> Column:
    return F.xxhash64("base", "number", _part(text, shift, F.col("width")))


def _dealt(visits: DataFrame, classes: DataFrame, numbers: range) -> DataFrame:
    """Shuffle the probe text for the given segments to each `task` holding a slice of their index.

    A `piece` covers the windows from `number` to `last_number`, as many as fit in one task. If
    replicating a window would cost more than sending its probes, each probe goes only to its own
    slice as a `key`, with `own` marking the line's own segment. `classes` holds the `size` and
    `edits` of each `base`.
    """
    spark = visits.sparkSession
    size, slices, number, replica = map(F.col, ("size", "slices", "number", "copy"))
    # Passing the bounds as columns keeps them out of the generated code, so all waves reuse it.
    bounds = {"lowest": numbers[0], "highest": numbers[-1]}
    classes = classes.filter(F.col("edits") >= numbers[0])
    classes = classes.withColumns(
        {name: F.least("edits", F.lit(n)) for name, n in bounds.items()}
    )
    segment_count = size * (F.col("highest") - F.col("lowest") + 1)
    total_segments = classes.agg(F.sum(segment_count)).first()[0] or 1
    per_task, per_core = (
        min(ceil(total_segments / n), SLICE)
        for n in (get_task_count(spark), get_core_count(spark))
    )
    # An unpartitioned window is safe: classes differ in length, so there are O(sqrt(text size)).
    segments_before = F.sum(segment_count).over(Window.orderBy("base")) - segment_count
    # Windows are ordered by segment number unless some segments are empty.
    span = F.greatest(
        F.when(F.col("base") > F.col("edits"), (per_core / size).cast("int")), F.lit(1)
    )
    partition_plan = {
        "tasks_before": segments_before / per_task,
        "tasks_per_number": size / per_task,
        "slices": F.ceil(size / SLICE).cast("int"),
        "span": span,
    }

    first_window = _Window.on(number)
    last_window = _Window.on(F.col("last_number"))
    is_whole = F.col("is_whole")
    piece = _part(
        "line", first_window.start, last_window.end - first_window.start
    ).cast("string")
    last_shift = F.greatest(F.length("piece") - F.col("width"), F.lit(0))
    is_own_segment = (F.col("shorter") == 0) & (
        first_window.own - first_window.start == replica
    )
    slice_offset = F.when(is_whole, replica).otherwise(F.pmod("key", slices)) / slices
    task = F.col("tasks_before") + F.col("tasks_per_number") * (
        number - F.col("lowest") + slice_offset
    )
    return (
        visits.join(F.broadcast(classes.withColumns(partition_plan)), "base")
        # The later join would infer this filter on one side only, preventing shuffle reuse.
        .filter(F.isnotnull("line_id"))
        .withColumn("number", F.explode(F.sequence("lowest", "highest", "span")))
        .withColumn("last_number", F.least(number + F.col("span") - 1, "highest"))
        .withColumns({"piece": piece, "width": first_window.width})
        .withColumn("plain", F.when(slices > 1, _ascii_bytes_or_null("piece")))
        .withColumn("last", F.when(slices > 1, last_shift).otherwise(0))
        .withColumn("is_whole", 2 * (slices - 1) <= F.col("last"))
        .withColumn("last", F.when(is_whole, slices - 1).otherwise(F.col("last")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("key", F.when(~is_whole, _key("piece", replica)))
        .select(
            *(
                "line_id",
                "length",
                "shorter",
                "base",
                "edits",
                "number",
                "last_number",
                "key",
            ),
            F.when(is_whole, F.col("piece")).alias("piece"),
            F.when(~is_whole & is_own_segment, 0).alias("own"),
            task.cast("int").alias("task"),
        )
        .fillna(0, "task")
        .repartitionById(ceil(total_segments / per_task), "task")
    )


def _build_probe_windows(pieces: DataFrame) -> DataFrame:
    """Explode each piece into one row per segment `number`, with `first` and `last` probe offsets.

    A row with a precomputed `key` is a single probe. Offsets are relative to the `plain` bytes, or
    else to a `window` substring extracted to shorten the UTF-8 scan. `own` is the offset of the
    line's own segment, and is null when probing a shorter class.
    """
    window = _Window.on(F.col("number"))
    piece_start = F.col("skipped")
    start = F.col("start")
    position_cols = {
        "start": window.start,
        "end": window.end,
        "width": window.width,
        "at": window.own,
    }
    is_whole = F.isnull("key")
    is_ascii = F.isnotnull("plain")
    origin = F.when(is_ascii, piece_start).otherwise(start)
    last_start = F.greatest(
        F.when(is_whole, F.least("end", "length") - F.col("width")), start
    )
    probe_cols = {
        "window": F.when(
            ~is_ascii, F.substr("piece", start - piece_start + 1, F.col("end") - start)
        ),
        "first": start - origin,
        "last": last_start - origin,
        "own": F.coalesce(
            "own", F.when(is_whole & (F.col("shorter") == 0), F.col("at") - origin)
        ),
    }
    return (
        pieces.select("*", _ascii_bytes_or_null("piece"), window.start.alias("skipped"))
        .withColumn("number", F.explode(F.sequence("number", "last_number", F.lit(1))))
        .withColumns(position_cols)
        .withColumns(probe_cols)
        .withColumn("plain", F.coalesce("plain", _ascii_bytes_or_null("window")))
    )


def _find_shared_segments(windows: DataFrame) -> DataFrame:
    """Find each `key` where one line's segment (`is_indexed`) matches another line's probe."""

    def explode_keys(shifts: Column) -> DataFrame:
        shifted = windows.withColumn("shift", F.explode(shifts))
        key = F.coalesce("key", _key("window", F.col("shift")))
        is_indexed = F.equal_null("shift", "own")
        return shifted.select(
            "task", "line_id", key.alias("key"), is_indexed.alias("is_indexed")
        )

    # Spark has a faster hash table for join keys that fit in 64 bits. Full keys are compared after.
    key_prefix = F.shiftright("key", 32).cast("int").alias("half")
    segments = explode_keys(F.when(F.isnotnull("own"), F.array("own")))
    index = segments.groupBy("task", "key").agg(F.min("line_id").alias("first_id"))
    index = index.select("task", key_prefix, F.col("key").alias("indexed"), "first_id")
    first_posting = F.struct(
        F.col("first_id").alias("line_id"), F.lit(True).alias("is_indexed")
    )
    return (
        explode_keys(F.sequence("first", "last", F.lit(1)))
        .select("*", key_prefix)
        .join(index.hint("shuffle_hash"), ["task", "half"])
        .filter("key ^ indexed = 0 AND line_id != first_id")
        .select(
            "key", F.inline(F.array(F.struct("line_id", "is_indexed"), first_posting))
        )
        .groupBy("key", "line_id")
        .agg(F.bool_or("is_indexed").alias("is_indexed"))
    )


def _build_probes_and_postings(
    lines: DataFrame, allowance: _EditBudget
) -> tuple[DataFrame, DataFrame]:
    """Return the probes whose `key` has an earlier line, and the postings of all keys.

    Each probe carries the key's `size` and `first_id`, and whether it `has_more` earlier postings.
    """
    by_class = lines.groupBy(allowance.length_class(F.length("line")).alias("base"))
    class_sizes = by_class.agg(F.count("*").alias("size"))
    classes = store(
        class_sizes.withColumn("edits", allowance.edits(F.col("base"))), "classes"
    )
    # With many edits the shuffle data exceeds the input, so process a few segments at a time to
    # limit disk usage. Six windows in one piece take about as much space as three separate ones.
    max_class_size = classes.agg(F.max("size")).first()[0] or 1
    wave_size = min(max(SLICE // max_class_size, 3), 6)
    line_classes = _explode_length_classes(lines, allowance)
    waves = (
        range(n, n + wave_size) for n in range(0, allowance.max_edits + 1, wave_size)
    )
    wave_dfs = (
        _find_shared_segments(_build_probe_windows(_dealt(line_classes, classes, wave)))
        for wave in waves
    )
    with temporary_settings(lines.sparkSession, _COPARTITIONED_JOIN_CONF):
        shared_segments = reduce(
            DataFrame.union, (store(df, "segments") for df in wave_dfs)
        )
    # Two probe-only lines need not be compared, so they are posted under the complement of the key,
    # which only indexed lines look up.
    key = F.col("key")
    complement_key = F.bitwise_not("key")
    is_indexed = F.col("is_indexed")
    postings = shared_segments.select(
        F.when(is_indexed, key).otherwise(complement_key).alias("key"), "line_id"
    )
    probe_keys = F.when(is_indexed, F.array(key, complement_key)).otherwise(
        F.array(key)
    )
    key_stats = postings.groupBy("key").agg(
        F.count("*"), F.min("line_id"), F.max("line_id")
    )
    key_stats = key_stats.toDF("key", "size", "first_id", "last")
    has_more = (F.col("size") > 2) | (
        (F.col("size") == 2) & (F.col("last") < F.col("line_id"))
    )
    all_probes = join_hot_keys(
        shared_segments.select(F.explode(probe_keys).alias("key"), "line_id"),
        key_stats,
        "key",
    )
    probes = (
        all_probes.filter("first_id < line_id")
        .withColumn("has_more", has_more)
        .drop("last")
    )
    return store(probes, "askers"), postings


def _filter_pairs_by_sketch(pairs: DataFrame, allowance: _EditBudget) -> DataFrame:
    """Drop pairs that their sketches rule out, and add the number of edits `allowed`."""
    allowed = allowance.edits(F.least("sketch.length", "other_sketch.length"))
    may_match = crowd_filters.may_be_within_distance(
        F.col("sketch"), F.col("other_sketch"), allowed
    )
    return pairs.filter(may_match).withColumn("allowed", allowed)


def _find_initial_candidates(
    probes: DataFrame, sketches: DataFrame, allowance: _EditBudget
) -> DataFrame:
    pairs = probes.select(
        "line_id", F.col("first_id").alias("other_line_id")
    ).distinct()
    other_sketches = sketches.toDF("other_line_id", "other_sketch")
    with_sketches = pairs.join(sketches, "line_id").join(
        other_sketches, "other_line_id"
    )
    return _filter_pairs_by_sketch(with_sketches, allowance).select(
        *_PAIR_KEY, "allowed"
    )


def _with_sketch_and_keys(df: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return one row per line with its `sketch` and parallel `lots`, `keys` and `sizes` arrays.

    A lot is a hash-based sampling rank below the key's size, and the arrays are sorted by it. They
    stay small: a line has at most about one key per probe, and the threshold bounds the probes.
    """
    sample_rank = F.pmod(F.xxhash64("line_id", "key"), "size").alias("lot")
    sorted_keys = F.sort_array(
        F.collect_list(F.struct(sample_rank, "key", "size"))
    ).alias("known")
    lines = df.groupBy("line_id").agg(sorted_keys)
    lines = lines.select("line_id", "known.lot", "known.key", "known.size")
    return lines.toDF("line_id", "lots", "keys", "sizes").join(sketches, "line_id")


def _further_candidates(
    asking: DataFrame, answering: DataFrame, lots: range, allowance: _EditBudget
) -> DataFrame:
    """Pair the lines in `asking` with earlier lines in `answering` whose sampling rank is in `lots`.

    A pair that shares several keys is emitted only for the key where the earlier line's sampling
    rank is lowest.
    """
    key_index = F.col("rank")
    posting_count = F.get("sizes", "rank")
    probes, postings = (
        lines.select("*", F.posexplode("keys").alias("rank", "key"))
        for lines in (asking, answering)
    )
    probes = probes.filter(posting_count > lots.start)
    sample_size = (F.least(F.max(posting_count), F.lit(lots.stop)) - lots.start).alias(
        "other_size"
    )
    key_sizes = store(
        probes.groupBy("key").agg(F.count("*").alias("size"), sample_size), "open-keys"
    )
    sampled_postings = (
        postings.filter(F.get("lots", key_index).between(lots.start, lots.stop - 1))
        .select("key", "line_id", "sketch", F.slice("keys", 1, key_index))
        .toDF("key", "other_line_id", "other_sketch", "keys_before")
    )
    sides = (probes.select("key", "line_id", "sketch", "keys"), sampled_postings)
    left, right = (join_hot_keys(side, key_sizes, "key") for side in sides)
    pairs = tiled_join(left, right, ["key"], "line_id", "size").filter(
        "other_line_id < line_id"
    )
    unique_pairs = _filter_pairs_by_sketch(pairs, allowance).filter(
        ~F.arrays_overlap("keys", "keys_before")
    )
    return unique_pairs.select(*_PAIR_KEY, "allowed")


def _verified(pairs: DataFrame, lines: DataFrame, distances: Column) -> DataFrame:
    """Verify candidate pairs by edit distance and return the earliest match for each line."""
    batch_counts = pairs.groupBy("line_id").agg(
        F.ceil(F.count("*") / BATCH_SIZE).alias("batches")
    )
    batch_id = F.pmod(F.xxhash64("other_line_id"), "batches").alias("batch")
    batched = (
        join_hot_keys(pairs, batch_counts, "line_id")
        .join(lines.toDF("other_line_id", "text"), "other_line_id")
        .groupBy("line_id", batch_id)
        .agg(
            F.collect_list(F.struct("other_line_id", "text", "allowed")).alias("others")
        )
        .join(lines, "line_id")
        # This stage is far more CPU-heavy than its size suggests, so repartition across all tasks.
        .repartition(get_task_count(pairs.sparkSession), F.xxhash64("line_id", "batch"))
    )
    with_distances = select_with_barrier(
        batched,
        ["line_id"],
        other_line_id=F.col("others.other_line_id"),
        distance=distances,
    )
    within_threshold = F.filter(
        F.arrays_zip("other_line_id", "distance"), lambda x: x.distance >= 0
    )
    matches = with_distances.select(
        "line_id", F.array_min(within_threshold).alias("match")
    ).dropna()
    earliest = matches.groupBy("line_id").agg(F.min("match").alias("match"))
    return store(earliest.select("line_id", "match.*"), "matches")

"""Cluster properties into peer segments by size, rent level, cost ratio and occupancy."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.analytics.properties import get_latest_reports
from loantape.functions.numbers import positive
from loantape.session import run_concurrently
from loantape.sources.ordered import add_row_number
from loantape.sources.scratch import materialize

FEATURE_COLUMNS = ("log_size", "log_rent", "cost_ratio", "occupancy")


def property_profiles(properties: DataFrame) -> DataFrame:
    """Compute the four features from each property's latest report, dropping incomplete rows."""
    size, revenue, expenses = map(positive, ("square_feet", "revenue", "expenses"))
    return (
        get_latest_reports(properties)
        .filter(F.col("occupancy").between(0, 1))
        .select(
            "property_id",
            F.log(size).alias("log_size"),
            F.log(revenue / size).alias("log_rent"),
            (expenses / revenue).alias("cost_ratio"),
            "occupancy",
        )
        .dropna()
    )


def segment_properties(
    profiles: DataFrame, num_segments: int = 8, num_starts: int = 3
) -> DataFrame:
    """Add `segment` using k-means on the standardized features, keeping the lowest-cost run.

    No segment is empty as long as there are at least as many rows as segments.
    """
    profiles = materialize(profiles, "property-profiles")
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in moments):
        return _fill_empty_segments(
            profiles.withColumn("segment", F.lit(0)), num_segments
        )
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            points
        )

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, seed) for seed in range(num_starts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assigned = best_model.transform(points).drop("features")
    num_nonempty = sum(size > 0 for size in best_model.summary.clusterSizes)
    return (
        assigned
        if num_nonempty == num_segments
        else _fill_empty_segments(assigned, num_segments)
    )


def _fill_empty_segments(assigned: DataFrame, num_segments: int) -> DataFrame:
    """Split the largest segments round-robin to fill any left empty by too few distinct profiles."""
    sizes = dict(assigned.groupBy("segment").count().take(num_segments))
    splits = {segment_id: [segment_id] for segment_id in range(num_segments)}
    for empty_id in sorted(splits.keys() - sizes.keys()):
        largest_id = max(
            sorted(sizes), key=lambda n: sizes[n] / len(splits[n]), default=0
        )
        splits[largest_id].append(empty_id)
    target_ids = F.array(*map(F.lit, splits.values()))[F.col("segment")]
    return (
        add_row_number(
            assigned, ["segment"], [F.xxhash64("property_id"), "property_id"], "turn"
        )
        .withColumn("segment", target_ids[F.col("turn") % F.size(target_ids)])
        .drop("turn")
    )

"""Score document quality with regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian over the `text_statistics` features, with covariance shrinkage
as in Friedman, "Regularized Discriminant Analysis" (1989). Fitting is a single aggregation over all
labelled rows, and only the two classes' sufficient statistics are collected to the driver.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.llm.rows import doc_id, text_bytes, unwrap_row, wrap_row
from loantape.llm.runtime import store
from loantape.llm.text_statistics import TextStatistics, statistics
from loantape.sources.shipping import ship_package

_NUM_FEATURES = len(TextStatistics._fields)


class Moments(NamedTuple):
    """Sufficient statistics for one class: row count, feature sums and sum of outer products."""

    count: int
    total: np.ndarray
    products: np.ndarray

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: the sum of outer products of deviations from the mean."""
        return self.products - np.outer(self.total, self.total) / self.count


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution that caches its covariance factorization for scoring."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def _inverse_cholesky(self) -> np.ndarray:
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant."""
        whitened = np.einsum("ij,nj->ni", self._inverse_cholesky, features - self.mean)
        squared_mahalanobis = (whitened**2).sum(axis=1)
        return np.log(np.diag(self._inverse_cholesky)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary QDA model: the prior log odds of good quality and a Gaussian for each class."""

    prior_log_odds: float
    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls,
        classes: Mapping[bool, Moments],
        pooling: float = 0.5,
        shrinkage: float = 0.02,
    ) -> Self:
        """Build a model from per-class moments, regularizing each class's covariance.

        Each covariance is shrunk toward the pooled covariance with weight `pooling`, then toward a
        scaled identity matrix with weight `shrinkage`. If either class is empty, the features are
        ignored and every score is the Laplace-smoothed fraction of good rows.
        """
        counts = {
            label: classes[label].count if label in classes else 0
            for label in (False, True)
        }
        prior = float(np.log((counts[True] + 1) / (counts[False] + 1)))
        if not all(counts.values()):
            standard_normal = Gaussian(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
            return cls(prior, standard_normal, standard_normal)
        pooled_cov = sum(moments.scatter for moments in classes.values()) / sum(
            counts.values()
        )

        def fit_gaussian(moments: Moments) -> Gaussian:
            blended_cov = (
                1 - pooling
            ) * moments.scatter / moments.count + pooling * pooled_cov
            # The variance floor prevents a singular covariance when a class's rows are identical.
            ridge = (shrinkage * np.diag(blended_cov).mean() + 1e-6) * np.eye(
                len(blended_cov)
            )
            return Gaussian(
                moments.total / moments.count, (1 - shrinkage) * blended_cov + ridge
            )

        return cls(prior, fit_gaussian(classes[False]), fit_gaussian(classes[True]))

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good quality for each feature row."""
        log_likelihood_ratio = self.good.log_density(features) - self.poor.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -(self.prior_log_odds + log_likelihood_ratio)))

    def score(self, features: Column) -> Column:
        """Apply `chances` to a column produced by `extract_features`."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    self.chances(batch.flatten().to_numpy().reshape(-1, _NUM_FEATURES))
                )

        return quality_score(features)


def extract_features() -> Column:
    """Return the features of the `text` column as an array column named `statistics`."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [statistics(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return text_statistics(text_bytes()).alias("statistics")


def fit_model(
    features_df: DataFrame, labels: DataFrame, **regularization: float
) -> QualityModel:
    """Fit a model on the `statistics` of rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Other label values are ignored, as are ids with conflicting labels. Duplicate labels count once.
    """
    valid_labels = (
        labels.withColumn("quality", F.col("quality").try_cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
    )
    features = [F.col("statistics")[i] for i in range(_NUM_FEATURES)]
    upper_indices = np.triu_indices(_NUM_FEATURES)
    class_sums = (
        features_df.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .groupBy(F.col("highest") == 1)
        .agg(
            F.count("*"),
            F.array(*(F.sum(feature) for feature in features)),
            F.array(
                *(F.sum(features[i] * features[j]) for i, j in zip(*upper_indices))
            ),
        )
    )
    class_moments = {}
    for is_good, count, total, upper_triangle in class_sums.collect():
        products = np.empty((_NUM_FEATURES, _NUM_FEATURES))
        products[upper_indices] = products.T[upper_indices] = upper_triangle
        class_moments[is_good] = Moments(count, np.array(total), products)
    return QualityModel.from_moments(class_moments, **regularization)


def score_documents(
    documents: DataFrame, labels: DataFrame, **regularization: float
) -> DataFrame:
    """Fit a model on `labels`, and return `doc_id` and a `score` from 0 to 1 for every row.

    The score depends only on the text, so duplicates score equally. Null text is scored as an empty
    string.
    """
    return _fit_and_score(
        documents.select(doc_id(), extract_features()), labels, regularization
    )


def with_scores(
    documents: DataFrame, labels: DataFrame, **regularization: float
) -> DataFrame:
    """Add a quality `score` to every row, for example to weight sampling in a data mix.

    Any existing `score` column is replaced. Document text is not shuffled.
    """
    rows = wrap_row(documents, doc_id(), extract_features())
    return unwrap_row(_fit_and_score(rows, labels, regularization), "score")


def filter_by_quality_score(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    **regularization: float
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all columns. Document text is not shuffled."""
    scored = _fit_and_score(
        wrap_row(documents, doc_id(), extract_features()), labels, regularization
    )
    return unwrap_row(scored.filter(F.col("score") >= threshold))


def _fit_and_score(
    df: DataFrame, labels: DataFrame, regularization: Mapping[str, float]
) -> DataFrame:
    ship_package(df.sparkSession)
    features_df = store(df, "statistics")
    model = fit_model(features_df, labels, **regularization)
    return features_df.withColumn("score", model.score(F.col("statistics"))).drop(
        "statistics"
    )

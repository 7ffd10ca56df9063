"""Null imputation and standardization for feature matrices."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.functions.scalar import nested_literal
from riskloom.learning.stages import DataclassModel, DataclassEstimator
from riskloom.operators import matrix


@dataclass(eq=False)
class NullImputerModel(DataclassModel):
    """Selects the features named in `values` and fills their nulls with the corresponding value."""

    values: dict[str, float | None]

    def _transform(self, features: DataFrame) -> DataFrame:
        names = list(self.values)
        fill_values = nested_literal(list(self.values.values()), "array<double>")
        imputed = F.zip_with(
            matrix.get_feature_values(features, names),
            fill_values,
            lambda value, fill: F.coalesce(value, fill),
        )
        return matrix.with_features(features, imputed, names)


@dataclass(eq=False)
class MeanImputer(DataclassEstimator):
    """Learns each feature's mean for null imputation. All-null features are dropped."""

    def _fit(self, features: DataFrame) -> NullImputerModel:
        means = matrix.aggregate_per_feature(features, mean=aggregates.mean("value"))
        return NullImputerModel(
            {
                name: stats.mean
                for name, stats in means.items()
                if stats.mean is not None
            }
        )


@dataclass(eq=False)
class Standardizer(DataclassEstimator):
    """Learns the mean and population standard deviation of each mean-imputed feature in a single pass.

    Imputed values equal the mean, so they add to the row count but not to the sum of squares. If that sum
    overflows, the standard deviation is infinite and the feature is scaled to 0.
    """

    def _fit(self, features: DataFrame) -> StandardizerModel:
        variance = aggregates.variance("value") * (F.count("value") - 1) / F.count("*")
        variance = F.nanvl(variance, F.lit(math.inf))
        moments = matrix.aggregate_per_feature(
            features, mean=aggregates.mean("value"), variance=variance
        )
        valid_moments = {
            name: stats for name, stats in moments.items() if stats.mean is not None
        }
        return StandardizerModel(
            {name: stats.mean for name, stats in valid_moments.items()},
            {
                name: math.sqrt(stats.variance or 1.0)
                for name, stats in valid_moments.items()
            },
        )


@dataclass(eq=False)
class StandardizerModel(DataclassModel):
    """Scales values to `(value - mean) / deviation` and maps nulls to 0. Constant features use a deviation of 1."""

    means: dict[str, float]
    deviations: dict[str, float]

    def _transform(self, features: DataFrame) -> DataFrame:
        names = list(self.means)
        feature_stats = nested_literal(
            [[self.means[name], self.deviations[name]] for name in names],
            "array<array<double>>",
        )
        scaled = F.zip_with(
            matrix.get_feature_values(features, names),
            feature_stats,
            lambda value, stats: F.coalesce((value - stats[0]) / stats[1], F.lit(0.0)),
        )
        return matrix.with_features(features, scaled, names)

"""Equal-frequency binning based on exact quantiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.scalar import nested_literal, count_below, ratio
from riskloom.learning.stages import DataclassModel, DataclassEstimator
from riskloom.operators import matrix
from riskloom.operators.quantiles import (
    evenly_spaced_probabilities,
    exact_quantiles,
    compute_feature_frequencies,
)
from riskloom.operators.search import with_count_below
from riskloom.runtime import create_local_dataframe


def compute_quantile_edges(
    features: DataFrame, bins: int, inner_only: bool = False
) -> dict[str, list[float]]:
    """Return each feature's distinct quantiles in steps of `1 / bins`. `inner_only` omits the 0 and 1 quantiles."""
    probabilities = (
        evenly_spaced_probabilities(bins)[1:-1]
        if inner_only
        else evenly_spaced_probabilities(bins)
    )
    quantiles = exact_quantiles(
        compute_feature_frequencies(features), ["feature"], probabilities
    )
    edges_by_feature = dict(
        quantiles.select("feature", F.array_distinct("quantiles")).collect()
    )
    return {
        name: edges_by_feature.get(name, [])
        for name in matrix.get_feature_names(features)
    }


@dataclass(eq=False)
class QuantileBinning(DataclassEstimator):
    """Splits each feature into at most `bins` bins. Duplicate edges are dropped, and constant features get no bins."""

    bins: int = 10

    def _fit(self, features: DataFrame) -> QuantileBinningModel:
        edges = compute_quantile_edges(features, self.bins)
        return QuantileBinningModel(
            {name: cuts if len(cuts) > 1 else [] for name, cuts in edges.items()}
        )


@dataclass(eq=False)
class QuantileBinningModel(DataclassModel):
    """Replaces each value with its bin index, or with null if it is out of range.

    Bins are right-closed (`lower_edge < x <= upper_edge`), and the first bin also includes its lower edge.
    """

    edges: dict[str, list[float]]

    def bin_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, index, lower, upper)
            for name, edges in self.edges.items()
            for index, (lower, upper) in enumerate(zip(edges, edges[1:]))
        ]
        return create_local_dataframe(
            spark, rows, "feature string, bin int, lower_edge double, upper_edge double"
        )

    def count_by_bin(self, features: DataFrame, **conditions: Column) -> DataFrame:
        """Return `bin_table` with one column per condition, counting the matching rows in each bin."""
        exploded = _assign_bins(
            features.withColumns(conditions), self.edges, *conditions
        )
        bin_index = F.expr("if(value = get(cuts, 0), 0, below - 1)").alias("bin")
        counts = exploded.groupBy("position", bin_index).agg(
            *[F.count_if(name).alias(name) for name in conditions]
        )
        feature_counts = counts.select(
            matrix.feature_name_at_position(list(self.edges)), "bin", *conditions
        )
        return (
            self.bin_table(features.sparkSession)
            .join(feature_counts, ["feature", "bin"], "left")
            .fillna(0, list(conditions))
        )

    def _transform(self, features: DataFrame) -> DataFrame:
        def get_bin_index(value: Column, edges: Column) -> Column:
            in_range = value.between(
                F.get(edges, 0), F.try_element_at(edges, F.lit(-1))
            )
            return F.when(
                in_range, F.greatest(count_below(edges, value) - 1, F.lit(0.0))
            )

        names = list(self.edges)
        edges = nested_literal(list(self.edges.values()), "array<array<double>>")
        return matrix.with_features(
            features,
            F.zip_with(
                matrix.get_feature_values(features, names), edges, get_bin_index
            ),
            names,
        )


def compute_quantile_iv(features: DataFrame, label: str, bins: int = 10) -> DataFrame:
    """Compute information value (`iv`) over quantile bins and a null bin, to screen features without a cut search."""
    cuts = compute_quantile_edges(features, bins, inner_only=True)
    binned = _assign_bins(features, cuts, label).withColumn(
        "bin", F.expr("if(value IS NULL, NULL, below)")
    )
    counts = binned.groupBy("position", "bin").agg(
        F.count_if(F.col(label) == 0).alias("good"),
        F.count_if(F.col(label) == 1).alias("bad"),
    )
    window = Window.partitionBy("position")
    shares = counts.withColumns(
        {name: ratio(name, F.sum(name).over(window)) for name in ("good", "bad")}
    )
    totals = shares.groupBy("position").agg(
        F.expr("sum(if(good * bad > 0, (good - bad) * ln(good / bad), 0)) AS iv")
    )
    return totals.select(matrix.feature_name_at_position(list(cuts)), "iv")


def _assign_bins(
    features: DataFrame, cuts: dict[str, list[float]], *keep: str
) -> DataFrame:
    """Explode the features named in `cuts`, adding each feature's `cuts` and the number of cuts `below` each value."""
    exploded = matrix.explode_features(
        matrix.select_features(features, list(cuts)), *keep
    )
    feature_cuts = nested_literal(list(cuts.values()), "array<array<double>>")[
        F.col("position")
    ]
    max_cuts = max(map(len, cuts.values()), default=0)
    return with_count_below(
        exploded.withColumn("cuts", feature_cuts),
        F.col("cuts"),
        "value",
        "below",
        max_cuts,
    )

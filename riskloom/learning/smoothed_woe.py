"""Simple weight-of-evidence (WoE) encoder: a smoothed log default rate per category or quantile bin.

Given the overall default rate `p`, a group's score is `ln(group default rate / ((p + smoothing) / (1 - p)))`, so higher
means riskier. This differs from the WoE in `binning`, where higher means safer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalar import nested_literal, ratio
from riskloom.learning.quantile_bins import QuantileBinning, QuantileBinningModel
from riskloom.learning.scaling import NullImputerModel
from riskloom.learning.stages import DataclassModel, DataclassEstimator
from riskloom.operators import matrix
from riskloom.operators.categories import (
    MAX_INLINE_CATEGORIES,
    count_events_by_category,
    with_category_values,
)
from riskloom.operators.cleaning import fill_missing
from riskloom.runtime import inline_or_materialize

# Placeholder category for nulls, and a small offset that avoids log(0) when a rate is 0.
MISSING_CATEGORY = "Missing"
EPSILON = 1e-10


@dataclass(eq=False)
class SmoothedWoeEncoder(DataclassEstimator):
    label: str
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    smoothing: float = 0.5
    bins: int = 10

    def category_table(self, df: DataFrame) -> DataFrame:
        """Return `n`, `events` and `woe` per `feature` and `category`."""
        imputed = _fill_missing_categories(df, self.categorical)
        return count_events_by_category(
            imputed, self.categorical, self.label
        ).withColumn("woe", self._woe(df))

    def bin_table(self, df: DataFrame) -> DataFrame:
        """Return `n`, `events` and `woe` per `feature` and `bin`. Nulls are imputed with `fill_value` (max + 1)."""
        features = matrix.pack_features(
            df.dropna(subset=self.label), self.numeric, keep=[self.label]
        )
        feature_stats = matrix.aggregate_per_feature(features, fill=F.max("value") + 1)
        imputer = NullImputerModel(
            {name: stats.fill for name, stats in feature_stats.items()}
        )
        imputed = imputer.transform(features)
        binning_model = QuantileBinning(self.bins).fit(imputed)
        counts = binning_model.count_by_bin(
            imputed, n=F.lit(True), events=F.col(self.label) == 1
        )
        return counts.select(
            "feature",
            "bin",
            "lower_edge",
            "upper_edge",
            nested_literal(imputer.values, "map<string,double>")[
                F.col("feature")
            ].alias("fill_value"),
            "n",
            "events",
            self._woe(df).alias("woe"),
        )

    def _fit(self, df: DataFrame) -> SmoothedWoeEncoderModel:
        fill_values: dict[str, float | None] = dict.fromkeys(self.numeric)
        edges: dict[str, list[float]] = {name: [] for name in self.numeric}
        scores: dict[str, list[float | None]] = {name: [] for name in self.numeric}
        for row in sorted(self.bin_table(df).collect(), key=lambda row: row.bin):
            fill_values[row.feature] = row.fill_value
            edges[row.feature][row.bin :] = [row.lower_edge, row.upper_edge]
            scores[row.feature].append(row.woe)
        categories = inline_or_materialize(
            self.category_table(df), MAX_INLINE_CATEGORIES
        )
        return SmoothedWoeEncoderModel(
            fill_values, edges, scores, list(self.categorical), categories
        )

    def _woe(self, df: DataFrame) -> Column:
        overall_rate = F.avg(self.label)
        baseline = df.agg(
            ratio(overall_rate + self.smoothing, 1 - overall_rate)
        ).scalar()
        rate = (F.col("events") + EPSILON) / (F.greatest("n", F.lit(1)) + EPSILON)
        return F.log(ratio(rate, baseline))


@dataclass(eq=False)
class SmoothedWoeEncoderModel(DataclassModel):
    """Replaces each fitted column with its WoE score. Unseen categories and out-of-range values map to null."""

    fills: dict[str, float | None]
    edges: dict[str, list[float]]
    scores: dict[str, list[float | None]]
    categorical: list[str]
    categories: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric = list(self.fills)
        imputed = NullImputerModel(self.fills).transform(
            matrix.pack_features(df, numeric, keep=df.columns)
        )
        binned = QuantileBinningModel(self.edges).transform(imputed)
        bin_scores = nested_literal(list(self.scores.values()), "array<array<double>>")
        scored = binned.withColumn(
            "_scores",
            F.zip_with(
                matrix.FEATURES_COL,
                bin_scores,
                lambda bin_index, scores: F.get(scores, bin_index.cast("int")),
            ),
        )
        encoded = scored.withColumns(
            {name: F.expr(f"_scores[{index}]") for index, name in enumerate(numeric)}
        )
        with_imputed_categories = _fill_missing_categories(
            encoded.drop(matrix.FEATURES_COL, "_scores"), self.categorical
        )
        return with_category_values(
            with_imputed_categories,
            self.categories,
            "woe",
            {name: name for name in self.categorical},
        )


def _fill_missing_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return fill_missing(df, dict.fromkeys(columns, MISSING_CATEGORY))

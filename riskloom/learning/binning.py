"""Supervised binning, weight-of-evidence (WoE) encoding and feature selection by information value (IV).

If `good` and `bad` are a bin's shares of all repaid and all defaulted rows, its WoE is
`ln(good / bad)`, so higher means lower risk, and its IV is `(good - bad) * WoE`.

All features are fitted together. Spark aggregates each into a small histogram of pre-bins with exact counts, without
shuffling the input rows. The histograms are then merged into bins in parallel, one small group per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalar import nested_literal, count_below
from riskloom.learning import bin_search, prebins
from riskloom.learning.stages import (
    FeatureSelectorModel,
    DataclassModel,
    DataclassEstimator,
)
from riskloom.operators import matrix
from riskloom.operators.categories import MAX_INLINE_CATEGORIES, with_category_values
from riskloom.runtime import (
    create_local_dataframe,
    inline_or_materialize,
    register_module_by_value,
)

ENCODED_SUFFIX = "_binned"
NULL_BIN = -1
BIN_SCHEMA = "feature string, bin int, lower_edge double, upper_edge double, n long, events long, woe double, iv double"

# Minimum information value for a feature to be considered predictive.
MIN_IV = 0.02

FEATURES_PER_TASK = 16

register_module_by_value(bin_search)


@dataclass(eq=False)
class OptimalBinning(DataclassEstimator):
    """Fits bins for every feature in a feature matrix and for the additional `categorical` columns.

    Bins maximise information value, subject to each containing at least `min_share` of the rows and default rates
    following `trend`: one of `bin_search.TRENDS`, or `auto`. Categories are first sorted by default rate.
    Nulls go in a separate bin and are encoded as `missing_woe`. Unlabelled rows are ignored.
    """

    label: str
    categorical: Sequence[str] = ()
    missing_woe: float = 0.05
    max_prebins: int = 20
    min_share: float = 0.05
    trend: str = "auto"

    def _fit(self, features: DataFrame) -> BinningModel:
        if self.trend not in ("auto", *bin_search.TRENDS):
            raise ValueError(f"Unknown trend {self.trend!r}")
        labelled = features.dropna(subset=self.label)
        numeric = matrix.get_feature_names(features)
        histograms = prebins.build_numeric_histograms(
            labelled, self.label, self.max_prebins
        )
        categories = None
        if self.categorical:
            categories = prebins.build_category_prebins(
                labelled, self.categorical, self.label, self.min_share
            )
            categories = inline_or_materialize(categories, MAX_INLINE_CATEGORIES)
            histograms = histograms.unionByName(
                prebins.build_category_histograms(categories)
            )

        names = [*numeric, *self.categorical]
        fitted_bins = {
            row.feature: row.asDict()
            for row in self._merge(histograms, len(names)).collect()
        }
        bins = {
            name: fitted_bins.get(name, bin_search.EMPTY_FEATURE_BINS) for name in names
        }
        return BinningModel(
            numeric, list(self.categorical), bins, self.missing_woe, categories
        )

    def _merge(self, histograms: DataFrame, n_features: int) -> DataFrame:
        """Merge pre-bins into bins. This is CPU-bound, so the partition count follows feature count, not data size."""
        n_partitions = min(
            histograms.sparkSession.sparkContext.defaultParallelism,
            n_features // FEATURES_PER_TASK + 1,
        )
        params = (self.min_share, self.trend, self.missing_woe)
        grouped = histograms.repartition(n_partitions, "feature").groupBy("feature")
        return grouped.applyInPandas(
            lambda pdf: bin_search.fit_feature_bins(pdf, *params),
            bin_search.FEATURE_SCHEMA,
        )


@dataclass(eq=False)
class BinningModel(DataclassModel):
    """Replaces numeric features and categorical columns with WoE-encoded features named `{name}_binned`.

    `bins` maps each name to a `bin_search.FEATURE_SCHEMA` record. Categorical columns are binned on each
    category's pre-bin index, stored in `categories`. Unseen categories are encoded as 0, and values outside the
    fitted range fall in the outermost bin. Features in `keep_raw` are also passed through, before the encoded ones.
    """

    numeric: list[str]
    categorical: list[str]
    bins: dict[str, dict]
    missing_woe: float
    categories: DataFrame | None
    keep_raw: Sequence[str] = ()

    def iv(self, name: str) -> float:
        return sum(self.bins[name]["iv"])

    def encoded_iv(self, name: str) -> float:
        """Return the information value obtained by re-binning the encoded feature."""
        return self.bins[name]["encoded_iv"]

    def varies(self, name: str) -> bool:
        """Return whether the feature had at least two distinct values during fitting."""
        return self.bins[name]["varies"]

    def only(self, names: Sequence[str], keep_raw: Sequence[str] = ()) -> BinningModel:
        """Return a model that encodes only the given features, to avoid computing the others."""
        selected = set(names)
        numeric, categorical = (
            [name for name in group if name in selected]
            for group in (self.numeric, self.categorical)
        )
        bins = {name: self.bins[name] for name in numeric + categorical}
        return BinningModel(
            numeric,
            categorical,
            bins,
            self.missing_woe,
            self.categories,
            list(keep_raw),
        )

    def numeric_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per numeric feature and bin. Bins cover `lower_edge <= x < upper_edge`; bin -1 is for nulls."""
        return self._table(spark, self.numeric)

    def category_table(self) -> DataFrame:
        """Return one row per column and category, with its `bin` index."""
        non_null_df = self.categories.dropna(subset="category").where(
            F.col("feature").isin(self.categorical)
        )
        cuts = nested_literal(
            {name: self.bins[name]["cuts"] for name in self.categorical},
            "map<string,array<double>>",
        )
        bin_index = count_below(cuts[F.col("feature")], F.col("prebin"), inclusive=True)
        return non_null_df.select("feature", "category", bin_index.alias("bin"))

    def categorical_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column and bin, listing its `categories`. Intended for low-cardinality columns."""
        members = (
            self.category_table()
            .groupBy("feature", "bin")
            .agg(F.collect_list("category").alias("members"))
        )
        sorted_categories = F.coalesce(
            F.sort_array("members"), nested_literal([], "array<string>")
        ).alias("categories")
        bins_df = self._table(spark, self.categorical).where(
            f"bin = {NULL_BIN} OR n > 0"
        )
        bins_df = bins_df.join(members, ["feature", "bin"], "left")
        return bins_df.select(
            "feature", "bin", sorted_categories, "n", "events", "woe", "iv"
        )

    def _transform(self, features: DataFrame) -> DataFrame:
        records = [
            {"cuts": self.bins[name]["cuts"], "woe": self.bins[name]["woe"][1:]}
            for name in self.bins
        ]
        lookups = nested_literal(
            records, "array<struct<cuts:array<double>,woe:array<double>>>"
        )
        numeric_woe = F.transform(
            matrix.get_feature_values(features, self.numeric),
            lambda value, index: self._weight(value.isNull(), value, lookups[index]),
        )
        arrays = [matrix.get_feature_values(features, self.keep_raw), numeric_woe]

        prebin_columns = {
            name: f"_prebin{index}" for index, name in enumerate(self.categorical)
        }
        if prebin_columns:
            features = with_category_values(
                features, self.categories, "prebin", prebin_columns
            )
            categorical_woe = [
                self._weight(features[name].isNull(), F.col(prebin), lookups[index])
                for index, (name, prebin) in enumerate(
                    prebin_columns.items(), start=len(self.numeric)
                )
            ]
            arrays.append(F.array(*categorical_woe))

        names = [*self.keep_raw, *[name + ENCODED_SUFFIX for name in self.bins]]
        return matrix.with_features(features, F.concat(*arrays), names).drop(
            *prebin_columns, *prebin_columns.values()
        )

    def _weight(self, is_missing: Column, value: Column, lookup: Column) -> Column:
        bin_woe = F.when(
            value.isNotNull(),
            F.get(lookup["woe"], count_below(lookup["cuts"], value, inclusive=True)),
        )
        return F.when(is_missing, float(self.missing_woe)).otherwise(
            F.coalesce(bin_woe, F.lit(0.0))
        )

    def _table(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        rows = []
        for name in names:
            bin_stats = self.bins[name]
            lower = [None, None, *bin_stats["cuts"]]
            upper = [None, *bin_stats["cuts"], None]
            bin_rows = zip(
                lower,
                upper,
                bin_stats["n"],
                bin_stats["events"],
                bin_stats["woe"],
                bin_stats["iv"],
            )
            rows += [
                (name, bin_index, *values)
                for bin_index, values in enumerate(bin_rows, start=NULL_BIN)
            ]
        return create_local_dataframe(spark, rows, BIN_SCHEMA)


@dataclass(eq=False)
class InformationValueSelector(DataclassEstimator):
    """Selects the matrix features whose information value after supervised binning is at least `min_iv`."""

    label: str
    min_iv: float = MIN_IV

    def report(self, features: DataFrame) -> DataFrame:
        model = OptimalBinning(self.label).fit(features)
        rows = [
            (name, bin_stats["cuts"], model.iv(name))
            for name, bin_stats in model.bins.items()
        ]
        iv_df = create_local_dataframe(
            features.sparkSession, rows, "feature string, cuts array<double>, iv double"
        )
        return iv_df.withColumn("selected", F.col("iv") >= self.min_iv)

    def _fit(self, features: DataFrame) -> FeatureSelectorModel:
        return FeatureSelectorModel.from_report(features, self.report(features))


@dataclass(eq=False)
class IVFilteredBinning(DataclassEstimator):
    """Fits `binning` and keeps only the features with an information value of at least `min_iv`."""

    binning: OptimalBinning
    min_iv: float = MIN_IV

    def _fit(self, features: DataFrame) -> BinningModel:
        model = self.binning.fit(features)
        return model.only(
            [name for name in model.bins if model.iv(name) >= self.min_iv]
        )

"""One-hot encoding of categorical columns into named 0/1 flag columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column, deduplicate_names
from riskloom.functions.scalar import flag
from riskloom.learning.stages import DataclassModel, DataclassEstimator
from riskloom.operators import matrix
from riskloom.operators.categories import unpivot_categories, with_category_values
from riskloom.operators.columns import alias_columns_by_position, string_columns
from riskloom.runtime import create_local_dataframe

# Placeholder category for nulls. The same string in the data is also treated as null.
NULL_CATEGORY = "nan"


@dataclass(eq=False)
class OneHot(DataclassEstimator):
    """Fits a one-hot encoder on the distinct values of `columns`, which defaults to all string columns.

    Each value becomes a named feature, with no limit on cardinality. For free-text columns,
    `OptimalBinning` or `RiskGroupEncoder` produces far fewer features.
    """

    columns: Sequence[str] | None = None
    null_flag: bool = True

    def _fit(self, df: DataFrame) -> OneHotModel:
        categories = {
            column: []
            for column in (string_columns(df) if self.columns is None else self.columns)
        }
        for column, value in (
            unpivot_categories(df, list(categories)).dropna().distinct().collect()
            if categories
            else []
        ):
            categories[column].append(value)
        return OneHotModel.from_values(categories, self.null_flag)


@dataclass(eq=False)
class OneHotModel(DataclassModel):
    """Replaces each categorical column with `{column}_{value}` flags. Unseen values are encoded as all zeros."""

    levels: dict[str, list[str]]
    null_flag: bool = True

    @classmethod
    def from_values(
        cls, categories: Mapping[str, Iterable[str]], null_flag: bool = True
    ) -> OneHotModel:
        null_level = [NULL_CATEGORY] if null_flag else []
        return cls(
            {
                column: sorted(set(values).difference(null_level)) + null_level
                for column, values in categories.items()
            },
            null_flag,
        )

    @property
    def flag_names(self) -> list[str]:
        return [
            f"{column}_{value}"
            for column, values in self.levels.items()
            for value in values
        ]

    def stored_names(self, df: DataFrame) -> list[str]:
        """Return the `transform` output column for each of `flag_names`. Case-insensitive collisions get a suffix."""
        passthrough_columns = self._kept(df)
        return deduplicate_names(passthrough_columns + self.flag_names)[
            len(passthrough_columns) :
        ]

    def locate(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return `df` with helper columns added, and the position of the active flag for each categorical column."""
        if not self.levels:
            return df, []
        key_columns = {
            column: f"_level{index}" for index, column in enumerate(self.levels)
        }
        levels = (
            (key_columns[column], value)
            for column, values in self.levels.items()
            for value in values
        )
        lookup_rows = [(*level, position) for position, level in enumerate(levels)]
        lookup_df = create_local_dataframe(
            df.sparkSession,
            lookup_rows,
            "feature string, category string, position int",
        )
        fill_value = F.lit(NULL_CATEGORY if self.null_flag else None)
        keyed_df = df.withColumns(
            {
                name: F.coalesce(as_column(column), fill_value)
                for column, name in key_columns.items()
            }
        )
        output_columns = {name: f"{name}_flag" for name in key_columns.values()}
        indexed_df = with_category_values(
            keyed_df, lookup_df, "position", output_columns
        )
        return indexed_df, [F.col(name).cast("int") for name in output_columns.values()]

    def melt(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Unpivot to one row per input row and flag: `id_columns`, the flag's exact name in `feature`, and its `value`."""
        flags = self._with_ones(df, id_columns).select(
            "*", matrix.explode_feature_names(self.flag_names)
        )
        return flags.select(
            *id_columns,
            "feature",
            flag(F.array_contains("_ones", F.col("position"))).alias("value"),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_columns = self._kept(df)
        aliased_df, aliases = alias_columns_by_position(
            self._with_ones(df, passthrough_columns)
        )
        flag_exprs = [
            f"if(array_contains({aliases['_ones']}, {i}), 1, 0) AS f{i}"
            for i in range(len(self.flag_names))
        ]
        encoded_df = aliased_df.selectExpr(
            *[aliases[name] for name in passthrough_columns], *flag_exprs
        )
        return encoded_df.toDF(
            *deduplicate_names(passthrough_columns + self.flag_names)
        )

    def _kept(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.levels]

    def _with_ones(
        self, df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        indexed_df, positions = self.locate(df)
        return indexed_df.select(
            *map(as_column, passthrough_columns),
            F.array(*positions).cast("array<int>").alias("_ones"),
        )

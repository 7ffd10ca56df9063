"""Encode categories as risk-level flags by default rate, producing a few columns regardless of cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalar import flag, percentage
from riskloom.learning.stages import DataclassModel, DataclassEstimator
from riskloom.operators import matrix
from riskloom.operators.categories import (
    MAX_INLINE_CATEGORIES,
    count_events_by_category,
    with_category_values,
)
from riskloom.operators.columns import string_columns
from riskloom.runtime import inline_or_materialize

# Typical default rate in percent, used as the threshold between high and low risk.
BASELINE_RATE_PERCENT = 8.2


def risk_level_conditions(
    rate: Column, lower: float, upper: float
) -> dict[str, Column]:
    """Return the condition for each risk level.

    If the thresholds are equal, there is no medium level and a rate at the threshold is both high and low.
    """
    medium = {"medium": (rate > lower) & (rate < upper)} if lower != upper else {}
    return {"high": rate >= upper, **medium, "low": rate <= lower}


@dataclass(eq=False)
class RiskGroupEncoder(DataclassEstimator):
    """Learns each category's `event` rate, in percent. Categories with no events are omitted."""

    columns: Sequence[str]
    label: str
    lower: float = BASELINE_RATE_PERCENT
    upper: float = BASELINE_RATE_PERCENT
    event: int = 1

    def _fit(self, df: DataFrame) -> RiskGroupEncoderModel:
        counts = (
            count_events_by_category(df, self.columns, self.label, self.event)
            .dropna()
            .filter("events > 0")
        )
        rates = counts.select(
            "feature", "category", percentage("events", "n").alias("rate")
        )
        return RiskGroupEncoderModel(
            list(self.columns),
            inline_or_materialize(rates, MAX_INLINE_CATEGORIES),
            self.lower,
            self.upper,
        )


@dataclass(eq=False)
class RiskGroupEncoderModel(DataclassModel):
    """Adds `{column}_{level}_risk` flags and drops the encoded source columns that are strings."""

    columns: list[str]
    rates: DataFrame
    lower: float
    upper: float

    @property
    def flag_names(self) -> list[str]:
        return list(self._flags())

    def rate_matrix(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return a feature matrix in which each category is replaced with its event rate."""
        with_rates = with_category_values(
            df, self.rates, "rate", {column: column for column in self.columns}
        )
        return matrix.pack_features(with_rates, self.columns, keep)

    def _transform(self, df: DataFrame) -> DataFrame:
        rate_columns = self._rate_columns()
        columns_to_drop = [name for name in string_columns(df) if name in self.columns]
        with_rates = with_category_values(df, self.rates, "rate", rate_columns)
        return with_rates.withColumns(self._flags()).drop(
            *rate_columns.values(), *columns_to_drop
        )

    def _rate_columns(self) -> dict[str, str]:
        return {column: f"_rate{index}" for index, column in enumerate(self.columns)}

    def _flags(self) -> dict[str, Column]:
        return {
            f"{column}_{level}_risk": flag(condition)
            for column, rate_column in self._rate_columns().items()
            for level, condition in risk_level_conditions(
                F.col(rate_column), self.lower, self.upper
            ).items()
        }

"""Shared rollup logic for the five history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from riskloom.learning.one_hot import OneHotModel
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.combining import union_by_name
from riskloom.operators.first_pass import first_pass
from riskloom.operators.rollup import roll_up
from riskloom.operators.skew import SkewedGroups
from riskloom.sources.schemas import (
    APPLICANT_ID,
    ROW_ORDER,
    numeric_attribute_columns,
    string_attribute_columns,
)

# Sort order for a loan's monthly records: within a month, a later record supersedes an earlier one.
MONTH_ORDER = ["months_balance", ROW_ORDER]

ALL_ROWS_SCOPE = "all rows"


@dataclass(frozen=True)
class RollupState:
    """State that a rollup fits on the full table: the `categories` of each scope, and table-level `values`.

    A rollup populates an empty state and reuses a fitted one. With a fitted state, an applicant's features
    therefore depend only on their own history.
    """

    categories: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    values: dict[str, object] = field(default_factory=dict)

    def study(
        self,
        df: DataFrame,
        keys: Sequence[str],
        row_id: Sequence[str],
        counts: Mapping[str, Column] | None = None,
        scope: str = ALL_ROWS_SCOPE,
    ) -> SkewedGroups:
        """Count rows and detect skewed groups. If `scope` is not yet fitted, also record categories and `counts`."""
        if scope in self.categories:
            return first_pass(df, [], {}, keys, row_id).heavy
        profile = first_pass(
            df, string_attribute_columns(df), counts or {}, keys, row_id
        )
        self.categories[scope] = profile.values
        self.values.update(profile.counts)
        return profile.heavy


def roll_up_attributes(
    parts: Sequence[DataFrame],
    state: RollupState,
    scope: str = ALL_ROWS_SCOPE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate every numeric attribute, and a one-hot flag for every fitted category, per applicant.

    No applicant may appear in more than one of `parts`. Unclustered records should go through `SkewedGroups.gather`
    first; those just partitioned by loan for a window already aggregate efficiently. See `roll_up` for `num_partitions`.
    """
    encoder = OneHotModel.from_values(state.categories[scope])

    def roll_up_part(part_df: DataFrame) -> DataFrame:
        indexed_df, flag_indices = encoder.locate(nullify_non_finite(part_df))
        return roll_up(
            indexed_df,
            APPLICANT_ID,
            numeric_attribute_columns(part_df),
            encoder.flag_names,
            flag_indices,
            num_partitions,
        )

    return union_by_name(map(roll_up_part, parts))

"""Binary search over a sorted array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_below(
    df: DataFrame,
    boundaries: Column,
    value_col: str,
    output_col: str,
    max_boundaries: int,
) -> DataFrame:
    """Add `output_col`, the number of sorted `boundaries` less than `value_col`, or 0 if the value is null.

    The binary search is unrolled so that Spark can use codegen; a lambda would be interpreted. Group by the
    result but do not filter on it, because predicate pushdown would inline each step into the next.
    """
    df = df.withColumn(output_col, F.lit(0))
    count_below = F.col(output_col)
    for step in (1 << power for power in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            output_col,
            count_below
            + F.when(
                F.get(boundaries, count_below + (step - 1)) < F.col(value_col), step
            ).otherwise(0),
        )
    return df

"""Aggregate expressions. All ignore nulls, use fixed-size buffers and partially aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.functions.scalar import flag


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0))


def mean(value: Column | str) -> Column:
    """Return the mean. It is exact for constant input, so floating-point error is not mistaken for signal."""
    value = as_column(value)
    return F.when(_all_equal(value), F.min(value)).otherwise(F.avg(value))


def variance(value: Column | str) -> Column:
    """Return the sample variance: null for fewer than two values and exactly 0 for constant input."""
    value = as_column(value)
    sample_variance = F.var_samp(value)
    return F.when(_all_equal(value) & sample_variance.isNotNull(), 0.0).otherwise(
        sample_variance
    )


def deviation(value: Column | str) -> Column:
    return F.sqrt(variance(value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of all rows where the condition is true."""
    return F.avg(flag(condition))


def sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct sort key that orders by `order_by` ascending, with nulls last."""
    fields = [
        field
        for name in order_by
        for field in (as_column(name).isNull(), as_column(name))
    ]
    return F.struct(
        *[field.alias(f"part{index}") for index, field in enumerate(fields)]
    )


def first_known(value: Column | str, order_by: Sequence[str]) -> Column:
    """Return the first non-null value in the given order."""
    value = as_column(value)
    return F.min_by(value, F.when(value.isNotNull(), sort_key(order_by)))


def last_known(value: Column | str, order_by: Sequence[str]) -> Column:
    """Return the last non-null value in the given order."""
    value = as_column(value)
    return F.max_by(value, F.when(value.isNotNull(), sort_key(order_by)))


def _all_equal(value: Column) -> Column:
    return F.min(value) == F.max(value)

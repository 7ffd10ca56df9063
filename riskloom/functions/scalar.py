"""Row-level expressions. Missing values are always represented as null, and no expression raises on null input."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.names import as_column, quote_identifier

DAYS_PER_YEAR = 365

# SQL template for `finite`. Much faster to build than `Column` expressions when there are hundreds of columns.
FINITE_SQL = "if(abs({x}) < double('inf'), {x}, NULL)"


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested list or dictionary as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark may otherwise inline a column's expression into a lambda that references it and re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def number(value: Column | str) -> Column:
    """Cast the value to double to avoid integer overflow in arithmetic."""
    return as_column(value).cast("double")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    if isinstance(value, str):
        return F.expr(FINITE_SQL.format(x=quote_identifier(value)))
    return F.when(F.abs(value) < math.inf, value)


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    return number(minuend) - as_column(subtrahend)


def product(*factors: Column | str) -> Column:
    return reduce(mul, map(number, factors))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns, or null if any of them is null."""
    return reduce(add, (number(name) * weight for name, weight in weights.items()))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def unbounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Like `ratio`, but dividing a non-zero value by zero returns infinity with the numerator's sign."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    is_infinite = (denominator == 0) & (numerator != 0)
    return F.when(is_infinite, F.signum(numerator) * math.inf).otherwise(
        ratio(numerator, denominator)
    )


def relative_difference(value: Column | str, base: Column | str) -> Column:
    return ratio(difference(value, base), base)


def percent_change(value: Column | str, base: Column | str) -> Column:
    return relative_difference(value, base) * 100


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded to one decimal place using half-even rounding.

    Rounding is done in tenths of a percent, where ties are exactly representable in binary.
    """
    return F.bround(ratio(number(numerator) * 1000, denominator)) / 10


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def missing_flag(value: Column | str) -> Column:
    return flag(as_column(value).isNull())


def age_in_years(days_offset: Column | str) -> Column:
    """Convert a negative day offset to the number of full years elapsed."""
    return (-number(days_offset) / DAYS_PER_YEAR).try_cast("int")


def year_bucket(days_offset: Column | str) -> Column:
    """Bucket a day offset into years relative to today. Yesterday falls in year -1."""
    return F.floor(number(days_offset) / DAYS_PER_YEAR).try_cast("int")


def cross_categories(first: Column | str, second: Column | str) -> Column:
    """Concatenate two categories with an underscore, returning null if either is null."""
    return F.concat(as_column(first), F.lit("_"), as_column(second))


def count_below(cuts: Column, value: Column, inclusive: bool = False) -> Column:
    """Count the cut points below the value, which gives its bin index. Intended for short arrays."""
    return F.size(
        F.filter(cuts, lambda cut: cut <= value if inclusive else cut < value)
    )


def row_count(columns: Sequence[str]) -> Column:
    """Count the non-null values across `columns` in each row. The other `row_` statistics also ignore nulls."""
    return reduce(add, (as_column(name).isNotNull().cast("int") for name in columns))


def row_sum(columns: Sequence[Column | str]) -> Column:
    return reduce(add, (F.coalesce(number(value), F.lit(0.0)) for value in columns))


def row_mean(columns: Sequence[str]) -> Column:
    return ratio(row_sum(columns), row_count(columns))


def row_std(columns: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation, or null for fewer than two non-null values."""
    mean = row_mean(columns)
    non_null_count = row_count(columns)
    sum_of_squares = row_sum([F.pow(difference(name, mean), 2) for name in columns])
    return F.when(non_null_count > 1, F.sqrt(ratio(sum_of_squares, non_null_count - 1)))


def row_min(columns: Sequence[str]) -> Column:
    return F.array_min(F.array(*map(number, columns)))


def row_max(columns: Sequence[str]) -> Column:
    return F.array_max(F.array(*map(number, columns)))

"""Grouped aggregations defined by a spec of columns and statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.functions.names import as_column
from riskloom.functions.scalar import finite, number
from riskloom.operators.columns import cast_columns, numeric_columns, string_columns
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.skew import SkewedGroups
from riskloom.runtime import materialize

Aggregator = Callable[[Column], Column]
AggregationSpec = Mapping[str, Sequence[str | Aggregator]]

ONE_PASS_STATISTICS: dict[str, Aggregator] = {
    "size": lambda value: F.count("*"),
    "count": F.count,
    "sum": aggregates.total,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "var": aggregates.variance,
    "std": aggregates.deviation,
}
ORDERED_STATISTICS = {"first": aggregates.first_known, "last": aggregates.last_known}
FREQUENCY_STATISTICS = ("mode", "nunique", "median")

NUMERIC_STATISTICS = ("min", "max", "mean", "sum")
STRING_STATISTICS = ("mode", "nunique", "count")


def aggregate_by_spec(
    df: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    prefix: str = "",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a `{prefix}{column}_{statistic}` column for each entry of `spec`.

    A statistic is `size`, `count`, `sum`, `min`, `max`, `mean`, `var`, `std`, `median`, `nunique`, `mode` (ties go
    to the lowest value), `first` or `last` (ordered by `order_by`), or a named function from a column to an aggregate.
    Rows with a null key are dropped. Medians, modes and distinct counts are exact. They are all derived from one
    frequency table, so a group's values are never collected in a single task.
    """
    df = df.dropna(subset=list(keys))
    one_pass_aggs = [F.count("*").alias("_rows")]
    frequency_spec = {}
    output_columns = []
    for column, statistics in spec.items():
        for statistic in statistics:
            name = f"{prefix}{column}_{getattr(statistic, '__name__', statistic)}"
            if statistic in FREQUENCY_STATISTICS:
                frequency_spec[name] = column, statistic
            else:
                one_pass_aggs.append(
                    _one_pass_aggregate(statistic, column, order_by).alias(name)
                )
            value = as_column(name)
            output_columns.append(
                F.coalesce(value, F.lit(0)).alias(name)
                if statistic == "nunique"
                else value
            )

    result = df.groupBy(*keys).agg(*one_pass_aggs)
    for table in (
        _compute_frequency_statistics(df, keys, frequency_spec)
        if frequency_spec
        else []
    ):
        result = result.join(table, list(keys), "left")
    return result.select(*keys, *output_columns)


def aggregate_and_join(
    parent_df: DataFrame,
    child_df: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    prefix: str = "",
) -> DataFrame:
    """Aggregate `child_df` with `aggregate_by_spec` and left join it to `parent_df`. Unmatched rows get nulls."""
    return parent_df.join(
        aggregate_by_spec(child_df, keys, spec, prefix), list(keys), "left"
    )


def summarize_by_type(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    carry: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Compute `NUMERIC_STATISTICS` for the numeric `columns` and `STRING_STATISTICS` for the string ones, per key.

    Columns in `carry` keep their name and take their first non-null value, ordered by `order_by`.
    """
    numeric_names = [name for name in numeric_columns(df) if name in columns]
    string_names = [name for name in string_columns(df) if name in columns]
    spec = (
        dict.fromkeys(carry, ["first"])
        | dict.fromkeys(numeric_names, NUMERIC_STATISTICS)
        | dict.fromkeys(string_names, STRING_STATISTICS)
    )
    summary = aggregate_by_spec(
        cast_columns(df, dict.fromkeys(numeric_names, "double")),
        [key],
        spec,
        order_by=order_by,
    )
    return summary.withColumnsRenamed({f"{name}_first": name for name in carry})


def get_latest_state(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the last non-null value of each column per group. The values may come from different rows.

    Additional aggregates in `also` are computed in the same scan. Supports streaming DataFrames.
    """
    agg_exprs = {
        name: aggregates.last_known(name, order_by) for name in columns
    } | dict(also or {})
    return df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in agg_exprs.items()]
    )


def with_group_totals(
    df: DataFrame, value_column: str, groups: Mapping[str, Sequence[str]], row_id: str
) -> DataFrame:
    """Add the group sum of `value_column` for each (name, keys) entry in `groups`. Rows with a null key get null."""
    result = df
    for name, keys in groups.items():
        totals = df.groupBy(*keys).agg(aggregates.total(value_column).alias(name))
        result = SkewedGroups.find(df, keys, [row_id]).join(result, totals)
    return result


def _one_pass_aggregate(
    statistic: str | Aggregator, column: str, order_by: Sequence[str]
) -> Column:
    if callable(statistic):
        return statistic(as_column(column))
    if statistic in ONE_PASS_STATISTICS:
        return ONE_PASS_STATISTICS[statistic](as_column(column))
    if statistic not in ORDERED_STATISTICS:
        raise ValueError(f"Unknown statistic {statistic!r}")
    if not order_by:
        raise ValueError(f"The statistic {statistic!r} needs order_by")
    return ORDERED_STATISTICS[statistic](column, order_by)


def _compute_frequency_statistics(
    df: DataFrame, keys: Sequence[str], frequency_spec: Mapping[str, tuple]
) -> list[DataFrame]:
    """Return per-group tables that together cover `frequency_spec`, a mapping of output name to (column, statistic)."""
    # Give each column its own alias, which is null in the rows that count the other columns.
    aliases = {
        column: f"_value{index}"
        for index, (column, _) in enumerate(frequency_spec.values())
    }
    sparse_structs = [
        F.struct(
            *[
                F.when(F.lit(column == active_column), as_column(column)).alias(alias)
                for column, alias in aliases.items()
            ]
        )
        for active_column in aliases
    ]
    exploded = df.select(*keys, F.inline(F.array(*sparse_structs))).dropna(
        "all", subset=list(aliases.values())
    )
    counts = exploded.groupBy(*exploded.columns).agg(F.count("*").alias("frequency"))
    if any(statistic == "median" for _, statistic in frequency_spec.values()):
        counts = materialize(counts)

    tables, agg_exprs = [], []
    for name, (column, statistic) in frequency_spec.items():
        value = F.col(aliases[column])
        if statistic == "median":
            column_counts = counts.filter(value.isNotNull()).select(
                *keys, finite(number(value)).alias("value"), "frequency"
            )
            medians = exact_quantiles(column_counts.dropna(subset="value"), keys, [0.5])
            tables.append(medians.select(*keys, F.col("quantiles")[0].alias(name)))
        elif statistic == "mode":
            mode_sort_key = F.when(
                value.isNotNull(), F.struct(-F.col("frequency"), value)
            )
            agg_exprs.append(F.min_by(value, mode_sort_key).alias(name))
        else:
            agg_exprs.append(F.count(value).alias(name))
    return [*tables, counts.groupBy(*keys).agg(*agg_exprs)] if agg_exprs else tables

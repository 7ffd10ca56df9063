"""Label counts per category and lookups of per-category values.

Category tables stay as DataFrames, with the source column name in `feature`, because cardinality is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.functions.scalar import nested_literal, percentage
from riskloom.operators import matrix
from riskloom.operators.skew import join_lookup

MAX_INLINE_CATEGORIES = 1000


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], *keep: str
) -> DataFrame:
    """Unpivot `columns` to long format, returning `feature`, `category` and the `keep` columns."""
    values = F.array(*[as_column(name).cast("string") for name in columns]).cast(
        "array<string>"
    )
    exploded_df = rows.select(*keep, F.posexplode(values).alias("position", "category"))
    return exploded_df.select(
        matrix.feature_name_at_position(columns), "category", *keep
    )


def count_events_by_category(
    rows: DataFrame, columns: Sequence[str], label_col: str, event_value: int = 1
) -> DataFrame:
    """Count labelled rows (`n`) and `events` per `feature` and `category`, including the null category."""
    long_df = unpivot_categories(rows.dropna(subset=label_col), columns, label_col)
    return long_df.groupBy("feature", "category").agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label_col) == event_value).alias("events"),
    )


def compute_label_percentages(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the label distribution within each category, as percentages rounded to one decimal place."""
    long_df = unpivot_categories(rows, columns, label_col).dropna()
    counts_df = long_df.groupBy("feature", "category", label_col).agg(
        F.count("*").alias("n")
    )
    totals_df = counts_df.withColumn(
        "category_total", F.sum("n").over(Window.partitionBy("feature", "category"))
    )
    return totals_df.withColumn(
        "percent_of_category", percentage("n", "category_total")
    )


def with_category_values(
    rows: DataFrame,
    lookup_df: DataFrame,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Look up `value_col` in `lookup_df` for each row's category. `output_cols` maps input to output column names.

    Null and unseen categories map to null. A small lookup table is inlined as a map literal; a larger one is joined.
    """
    entries_df = lookup_df.select(
        "feature", "category", F.col(value_col).cast("double")
    ).dropna()
    entries = entries_df.limit(MAX_INLINE_CATEGORIES + 1).collect()
    if len(entries) <= MAX_INLINE_CATEGORIES:
        return rows.withColumns(
            {
                name: _inline_lookup(entries, column)
                for column, name in output_cols.items()
            }
        )

    for column, name in output_cols.items():
        mapping_df = (
            entries_df.filter(F.col("feature") == column)
            .select("category", value_col)
            .toDF("_category", "_found")
        )
        keyed_df = rows.withColumn("_category", as_column(column).cast("string"))
        rows = (
            join_lookup(keyed_df, mapping_df, ["_category"])
            .withColumn(name, F.col("_found"))
            .drop("_category", "_found")
        )
    return rows


def _inline_lookup(entries: Sequence[Row], column: str) -> Column:
    value_by_category = {
        category: value for feature, category, value in entries if feature == column
    }
    return F.try_element_at(
        nested_literal(value_by_category, "map<string,double>"),
        as_column(column).cast("string"),
    )

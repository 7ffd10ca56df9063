"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.names import as_column


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key from the ID and text hash, to distinguish documents with duplicate or null IDs."""
    return F.struct(
        as_column(id_column).alias("id"),
        F.xxhash64(as_column(text_column)).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    name = unused_column_name(df, "record")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `lookup_df` on its `key` column as a single struct. Return the result and the struct column's name.

    If keys may be skewed, pass a materialized table: Spark then broadcasts it if it is small enough, and otherwise
    splits the skewed join partitions.
    """
    left_key, right_key, match_column = (
        unused_column_name(df, name) for name in ("left_key", "right_key", "found")
    )
    value_columns = [name for name in lookup_df.columns if name != "key"]
    right_df = lookup_df.select(
        F.col("key").alias(right_key), F.struct(*value_columns).alias(match_column)
    )
    return (
        df.withColumn(left_key, join_key)
        .join(right_df, F.col(left_key) == F.col(right_key), "left")
        .drop(left_key, right_key),
        match_column,
    )


def map_arrays(
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: Column,
    result_type: str,
) -> Column:
    """Run `kernel` once per partition over a column's Arrow batches. It must produce one result per input value.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for every reference to its result.
    """

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(arrays)

    return F.arrow_udf(run, result_type).asNondeterministic()(column)


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per `query_id` by `score`, with their `rank`. Ties are broken by ascending `id`.

    Spark limits each task's hits to `k` per query before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )

"""Read extracts from Parquet tables or CSV files with headers, and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.operators.columns import (
    cast_columns,
    compute_column_statistics,
    select_columns,
)
from riskloom.runtime import materialize, run_concurrently
from riskloom.sources import files
from riskloom.sources.csv_lines import NULL_MARKERS
from riskloom.sources.schemas import (
    EXTRACT_SCHEMAS,
    LABEL_TABLE,
    LABEL_SCHEMA,
    ROW_ORDER,
    ExtractSchema,
)
from riskloom.sources.tables import (
    FORMATS,
    PART,
    PLACE_IN_PART,
    Table,
    add_row_numbers,
    read_csv,
)

# Names that CSV readers assign to an unnamed first column holding a saved row index.
SAVED_INDEX_NAMES = ("_c0", "unnamed: 0")


class ExtractError(ValueError):
    """Raised when an extract is missing, is ambiguous or lacks a required column."""


def read_extract(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    schema: ExtractSchema | None = None,
) -> DataFrame:
    """Read the extract `name` with lowercase column names and the types in `schema` (default: its declared schema).

    Undeclared columns are kept; in CSV they are inferred as double if all values are numeric, otherwise as string.
    CSV is parsed once into a scratch table, failing fast on a malformed line or number. If the row order column is
    declared but missing from the input, rows are numbered across files in path order.
    """
    schema = schema or EXTRACT_SCHEMAS[name]
    df, file_format = _read_raw_extract(spark, data_dir, name, schema)
    is_csv = file_format == "csv"
    order_columns = [ROW_ORDER] if ROW_ORDER in schema.optional else []
    columns = columns or list(dict.fromkeys([*df.columns, *order_columns]))
    df = df.drop(*set(df.columns).difference(columns))
    df = (
        _parse_numeric_columns(df, schema)
        if is_csv
        else _cast_to_declared_types(df, schema)
    )
    if ROW_ORDER in df.columns or ROW_ORDER not in columns:
        projected_df = df if df.columns == columns else select_columns(df, columns)
        return materialize(projected_df) if is_csv else projected_df

    # Spark reads file splits largest first, so row IDs only reflect file order within a split.
    split_id = F.format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    row_position = (
        F.monotonically_increasing_id() if is_csv else F.col("_metadata.row_index")
    )
    indexed_df = df.select("*", split_id.alias(PART), row_position.alias(PLACE_IN_PART))
    return select_columns(
        add_row_numbers(materialize(indexed_df) if is_csv else indexed_df, ROW_ORDER),
        columns,
    )


def read_extracts(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: read_extract(spark, data_dir, name), names
            ),
        )
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels from the `target` table, falling back to `application_train`."""
    name = (
        LABEL_TABLE
        if _find_extract_files(spark, data_dir, LABEL_TABLE)
        else "application_train"
    )
    return read_extract(spark, data_dir, name, list(LABEL_SCHEMA.needed), LABEL_SCHEMA)


def write_labels(
    spark: SparkSession, input_dir: str, label_dir: str, file_format: str = "parquet"
) -> None:
    """Write the labels to a standalone table, so `read_labels` needs no other extract in `label_dir`."""
    labels_df = read_extract(
        spark, input_dir, "application_train", list(LABEL_SCHEMA.needed), LABEL_SCHEMA
    )
    Table(spark, label_dir, LABEL_TABLE, file_format).write(labels_df)


def validate_extracts(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast with `ExtractError` if an extract or required column is missing. Only headers are read."""
    run_concurrently(
        spark,
        lambda name: _read_raw_extract(spark, data_dir, name, EXTRACT_SCHEMAS[name]),
        names,
    )


def stream_extract(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the extract `name` as a stream of Parquet files arriving in `input_dir`."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return (
        spark.readStream.schema(EXTRACT_SCHEMAS[name].schema)
        .options(**options)
        .parquet(input_dir)
    )


def _read_raw_extract(
    spark: SparkSession, data_dir: str, name: str, schema: ExtractSchema
) -> tuple[DataFrame, str]:
    matches = _find_extract_files(spark, data_dir, name)
    if len(matches) != 1:
        raise ExtractError(
            f"Expected one {name}.parquet or {name}.csv in {data_dir}, found {len(matches)}"
        )
    [(path, file_format)] = matches
    df = (
        spark.read.parquet(path)
        if file_format == "parquet"
        else _read_csv_as_strings(spark, path)
    )
    lowercase_names = {
        column: column.lower() for column in df.columns if not column.islower()
    }
    df = df.withColumnsRenamed(lowercase_names).drop(*SAVED_INDEX_NAMES)
    missing_columns = [column for column in schema.needed if column not in df.columns]
    if missing_columns:
        raise ExtractError(
            f"{path} lacks the needed columns {', '.join(missing_columns)}"
        )
    return df, file_format


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with all columns as strings.

    Part files written by Spark are read in multiline mode, so their fields may contain line breaks. Other files are
    split across tasks at line boundaries.
    """
    is_spark_output = files.is_complete(spark, path)
    raw_df = read_csv(spark, path, multiLine=is_spark_output)
    # Spark can only reject mismatched headers across part files if every column is named.
    skip_header_check = raw_df.columns[0] in SAVED_INDEX_NAMES
    return read_csv(
        spark,
        path,
        raw_df.schema,
        multiLine=is_spark_output,
        enforceSchema=skip_header_check,
    )


def _find_extract_files(
    spark: SparkSession, data_dir: str, name: str
) -> list[tuple[str, str]]:
    """Find `{name}.parquet` or `{name}.csv`, falling back to all case-insensitive or prefixed matches."""
    for file_format in FORMATS:
        path = files.join(data_dir, f"{name}.{file_format}")
        if files.exists(spark, path):
            return [(path, file_format)]
    return [
        (files.join(data_dir, entry), file_format)
        for entry in files.list_names(spark, data_dir)
        for file_format in FORMATS
        if f"_{entry.lower()}".endswith(f"_{name}.{file_format}")
    ]


def _cast_to_declared_types(df: DataFrame, schema: ExtractSchema) -> DataFrame:
    mismatched_columns = [
        column
        for column, dtype in df.dtypes
        if schema.types.get(column, dtype) != dtype
    ]
    return (
        cast_columns(
            df, {column: schema.types[column] for column in mismatched_columns}
        )
        if mismatched_columns
        else df
    )


def _parse_numeric_columns(raw_df: DataFrame, schema: ExtractSchema) -> DataFrame:
    types = dict(schema.types)
    undeclared_columns = [column for column in raw_df.columns if column not in types]
    if undeclared_columns:
        undeclared_df = raw_df.select(
            *[
                _replace_null_markers(column).alias(column)
                for column in undeclared_columns
            ]
        )
        non_numeric_counts_df = compute_column_statistics(
            undeclared_df,
            undeclared_columns,
            {"words": "count({x}) - count(try_cast({x} AS double))"},
        )
        types |= {
            column: "string" if count else "double"
            for column, count in non_numeric_counts_df.collect()
        }
    return raw_df.withColumns(
        {
            name: _parse_number_or_fail(name, types[name])
            for name in raw_df.columns
            if types[name] != "string"
        }
    )


def _parse_number_or_fail(column: str, data_type: str) -> Column:
    field = _replace_null_markers(column)
    # Tools that store nullable integers as floats write them as `3.0`.
    numeric_text = (
        field if data_type == "double" else F.regexp_replace(field, r"\.0*$", "")
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"{column} must be of type {data_type}, but holds "), field)
    )
    return F.when(
        field.isNotNull(), F.coalesce(numeric_text.try_cast(data_type), parse_error)
    )


def _replace_null_markers(column: str) -> Column:
    return F.when(~as_column(column).isin(*NULL_MARKERS), as_column(column))

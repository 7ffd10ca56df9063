"""Strict line-by-line parsing of incoming CSV files.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Ingestion instead
requires parsing each file with its own header and keeping each invalid line with its rejection reason.

The parsers take a DataFrame of lines with `file_name`, `line_text` and `seq`, which orders lines within a file.
The first line of each file is its header. Records never span lines, so large files can be parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalar import finite
from riskloom.operators.skew import join_lookup
from riskloom.sources.schemas import ExtractSchema

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN", "nan", "NULL", "null")

HEADER, EMPTY, REJECTED, ACCEPTED = OUTCOMES = (
    "header",
    "empty",
    "rejected",
    "accepted",
)

# Possessive quantifiers prevent backtracking, keeping match time linear in the field length.
_FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in `path` as one row per line. File names must be unique."""
    sort_key = F.struct(
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return (
        spark.read.text(path)
        .select("_metadata.file_name", sort_key, "value")
        .toDF("file_name", "seq", "line_text")
    )


def parse_lines(lines_df: DataFrame, schema: ExtractSchema) -> DataFrame:
    """Parse and validate each line, setting its `outcome` to one of `OUTCOMES`.

    Accepted lines have the schema's typed columns, matched case-insensitively by header name. Rejected lines have
    their `line_text` and a `reason`. Required columns must be non-null; columns missing from the file are null.
    """
    lowercase_header = F.transform("header", lambda name: F.lower(name))
    field_indices = F.transform(
        F.lit(list(schema.types)),
        lambda name: F.array_position(lowercase_header, name).cast("int") - 1,
    )
    layouts_df = _parse_headers(lines_df).select(
        "file_name", "header_seq", "width", field_indices.alias("slots")
    )
    split_df = _join_and_split_lines(lines_df, layouts_df).withColumn(
        "texts", F.transform("slots", lambda index: _value(F.get("fields", index)))
    )

    raw_values = {
        name: F.col("texts")[index] for index, name in enumerate(schema.types)
    }
    typed_df = split_df.withColumns(
        {
            name: _strict_cast(raw_values[name], data_type)
            for name, data_type in schema.types.items()
        }
    )
    reason = F.coalesce(
        F.when(F.col("width").isNull(), "broken quoting in the header"),
        F.when(F.col("fields").isNull(), "broken quoting"),
        F.when(F.array_size("fields") != F.col("width"), "wrong number of fields"),
        *[
            F.when(text.isNotNull() & F.col(name).isNull(), f"invalid {name}")
            for name, text in raw_values.items()
        ],
        *[F.when(F.col(name).isNull(), f"missing {name}") for name in schema.needed],
    )
    outcome = (
        F.when(F.col("seq") == F.col("header_seq"), HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("reason").isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    classified_df = typed_df.withColumn("reason", reason).withColumn("outcome", outcome)
    return classified_df.select(
        "file_name",
        "outcome",
        *[
            F.when(F.col("outcome") == REJECTED, F.col(name)).alias(name)
            for name in ("line_text", "reason")
        ],
        *[
            F.when(F.col("outcome") == ACCEPTED, F.col(name)).alias(name)
            for name in schema.types
        ],
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types (`bigint`, `double` or `string`) from all of its well-formed records.

    A column containing nulls is never `bigint`, as tools without nullable integers would read it as floats.
    """
    headers_df = _parse_headers(lines_df)
    split_df = _join_and_split_lines(
        lines_df, headers_df.select("file_name", "header_text", "width")
    )
    records_df = split_df.filter("line_text <> '' AND line_text <> header_text")
    fields = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
    exploded_df = records_df.select(
        "file_name", F.posexplode(fields).alias("column_position", "field")
    )
    text = F.col("text")
    counts_df = (
        exploded_df.withColumn("text", _value(F.col("field")))
        .groupBy("file_name", "column_position")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(text.isNull()).alias("n_null"),
            F.count(_strict_cast(text, "bigint")).alias("integers"),
            F.count_if(~text.rlike(_DECIMAL_PATTERN)).alias("words"),
        )
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("header").alias("column_position", "name")
    )
    return columns_df.join(
        counts_df, ["file_name", "column_position"], "left"
    ).selectExpr(
        "file_name",
        "column_position",
        "if(name = '', concat('Unnamed: ', column_position), name) AS column_name",
        "CASE WHEN words > 0 THEN 'string' WHEN integers = n_records THEN 'bigint' ELSE 'double' END AS inferred_type",
        "coalesce(n_records, 0) AS n_records",
        "coalesce(n_null, 0) AS n_null",
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("seq").alias("header_seq"),
        F.min_by("line_text", "seq").alias("header_text"),
    )
    split_df = _with_fields(first_lines_df, F.col("header_text"))
    return split_df.withColumns(
        {"header": F.transform("fields", _unquote), "width": F.array_size("fields")}
    )


def _join_and_split_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        lines_df.select("file_name", "seq", "line_text"),
        headers_df,
        ["file_name"],
        row_id=["seq"],
    )
    return _with_fields(joined_df, F.col("line_text"))


def _with_fields(df: DataFrame, line: Column) -> DataFrame:
    """Add the still quoted `fields` of a line; null if they do not add up to it, which means broken quoting."""
    regex_matches = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    fields = F.when(line.contains('"'), regex_matches).otherwise(F.split(line, ","))
    is_well_formed = F.array_join("fields", ",") == line
    return df.withColumn("fields", fields).withColumn(
        "fields", F.when(is_well_formed, F.col("fields"))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _value(field: Column) -> Column:
    return F.when(
        ~field.isin(*NULL_MARKERS, *[f'"{marker}"' for marker in NULL_MARKERS]),
        _unquote(field),
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it is a plain literal within the type's range.

    A cast alone would accept ` 1` and `1d`.
    """
    if data_type == "string":
        return text
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))

"""Table I/O for jobs. Each table is a directory of part files: `{folder}/{name}.parquet` or `{folder}/{name}.csv`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.names import as_column, exact_name
from riskloom.operators import matrix
from riskloom.operators.combining import sort_rows
from riskloom.operators.skew import join_lookup
from riskloom.operators.windows import RunningSum, with_window_features
from riskloom.sources import files

FORMATS = ("parquet", "csv")
PART, PLACE_IN_PART = "_part", "_place_in_part"

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    folder: str
    name: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {self.file_format!r}"
            )

    @property
    def path(self) -> str:
        return files.join(self.folder, f"{self.name}.{self.file_format}")

    def is_complete(self) -> bool:
        return files.is_complete(self.spark, self.path)

    def completed_at(self) -> int:
        return files.get_commit_time_ms(self.spark, self.path)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table, leaving the rest of the parent directory untouched."""
        options = CSV_DIALECT if self.file_format == "csv" else {}
        df.write.save(self.path, self.file_format, mode="overwrite", **options)

    def write_sorted(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Write range-partitioned part files that are globally sorted when read in file name order."""
        self.write(sort_rows(df, order_by))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. CSV columns are read as strings unless a schema is given."""
        if self.file_format == "csv":
            # Names may contain newlines. multiLine makes files unsplittable, but each was written by one task anyway.
            return read_csv(self.spark, self.path, schema, multiLine=True)
        return self.spark.read.load(self.path, "parquet", schema)

    def read_with_positions(self) -> DataFrame:
        """Read a Parquet table and add a 1-based `row_position`, ordered by file name and row index."""
        position_columns = {
            PART: F.col("_metadata.file_name"),
            PLACE_IN_PART: F.col("_metadata.row_index"),
        }
        return add_row_numbers(
            self.read().withColumns(position_columns), "row_position"
        )

    def write_features(self, features_df: DataFrame) -> None:
        """Write a feature matrix with one column per feature."""
        self.write(matrix.unpack_features(features_df))

    def read_features(self, key: str) -> DataFrame:
        """Read a feature table as a matrix with its original names, keeping the first of any duplicate column names."""
        stored_df = self.read()
        feature_names = list(
            dict.fromkeys(name for name in stored_df.columns if name.lower() != key)
        )
        keyed_df = stored_df.withColumn(key, as_column(key).cast("bigint"))
        return matrix.rename_features(
            matrix.pack_features(keyed_df, feature_names, keep=[key]), exact_name
        )


def add_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Replace `PART` and its consecutive row index `PLACE_IN_PART` with a 1-based global row number in that order."""
    part_sizes_df = df.groupBy(PART).agg(
        F.count("*").alias("rows"), F.max(PLACE_IN_PART).alias("last")
    )
    offset = RunningSum(
        F.col("rows"), finish=lambda running_total: running_total - F.col("last")
    )
    offsets_df = with_window_features(
        part_sizes_df, [], [PART], {"_shift": offset}
    ).select(PART, "_shift")
    joined_df = join_lookup(df, offsets_df, [PART], row_id=[PLACE_IN_PART])
    return joined_df.withColumn(
        output_column, F.col(PLACE_IN_PART) + F.col("_shift")
    ).drop(PART, PLACE_IN_PART, "_shift")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV with a header, parsing empty fields as null and `""` as an empty string. Fail on malformed rows."""
    # Spark only distinguishes nulls from empty strings when nullValue is not the empty string.
    return spark.read.csv(
        path, schema, nullValue="\0", mode="FAILFAST", **CSV_DIALECT, **options
    )

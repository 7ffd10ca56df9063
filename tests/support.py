"""Helpers for building small inputs and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.operators import matrix
from riskloom.operators.skew import BLOCK_ROWS_CONF_KEY
from riskloom.runtime import create_local_dataframe
from riskloom.sources.schemas import EXTRACT_SCHEMAS

NAN, INF = float("nan"), float("inf")

# Force small tables through the large-table code paths: group splitting, shuffle joins and many partitions.
CLUSTER_LIKE_CONFIG = {
    BLOCK_ROWS_CONF_KEY: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each extract in `data_dir`."""
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def table(spark, schema, *rows):
    return create_local_dataframe(spark, rows, schema)


def make_labelled_matrix(spark, labels, **features):
    """Build a feature matrix with an `id` column and a `y` label column. NaN feature values become null."""
    columns = {
        name: np.asarray(values, dtype=float) for name, values in features.items()
    }
    pandas_df = pd.DataFrame(
        {
            "id": np.arange(len(labels)),
            "y": np.asarray(labels, dtype="int32"),
            **columns,
        }
    )
    return matrix.pack_features(
        spark.createDataFrame(pa.Table.from_pandas(pandas_df)), list(features)
    )


def collect_sorted_rows(df, *order_by):
    """Collect rows as tuples, sorted by `order_by` (the first column by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns[:1])).collect()]


def collect_by_feature(report, column):
    return dict(report.select("feature", column).collect())


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_matches_sql(df, connection, sql):
    """Assert that `df` matches the SQL result's columns, types and rows, ignoring row order.

    Floating-point columns are compared with a tolerance.
    """
    actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_match = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
            is_match &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_match = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as {actual.take(mismatches[:1]).to_pylist()}"
            f" in place of {expected.take(mismatches[:1]).to_pylist()}"
        )

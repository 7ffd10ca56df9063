"""Spark session setup, shared scratch storage and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Recording a Python call site for every expression dominates the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Jobs with hundreds of features keep large query plans in memory and use a thread per shuffle and broadcast.
MAX_WIDE_JOBS = 3

_checkpoint_dir_lock = threading.Lock()
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it to `repartition` explicitly stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
            files.delete_on_exit(spark, checkpoint_dir)
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    files.create_directory(spark, scratch_dir)
    files.delete_on_exit(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back. This truncates the lineage and survives executor loss."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    df.write.parquet(files.join(scratch_dir, "rows"))
    materialized_df = spark.read.schema(df.schema).parquet(
        files.join(scratch_dir, "rows")
    )
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        files.delete_directory(df.sparkSession, _materialized_dirs.pop(df))


@contextmanager
def checkpointed(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `df` and delete the files on exit. Unlike `materialize`, this preserves partitioning and row order."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    with cached(df) as cached_df:
        checkpointed_df = cached_df.checkpoint()
    try:
        yield checkpointed_df
    finally:
        files.delete_directory(
            spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Partitions cached on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def inline_or_materialize(df: DataFrame, max_local_rows: int) -> DataFrame:
    """Inline a fitted table as a local relation if it has at most `max_local_rows` rows; otherwise materialize it."""
    rows = df.limit(max_local_rows + 1).collect()
    if len(rows) > max_local_rows:
        return materialize(df)
    return create_local_dataframe(df.sparkSession, rows, df.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from fitted parameters, using Arrow so that scans do not need Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    task: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `task` to each item in a thread pool so that their Spark jobs run concurrently on the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]


def run_tasks_concurrently(
    spark: SparkSession, *tasks: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently and return their results in order."""
    return run_concurrently(spark, lambda task: task(), tasks)


def register_module_by_value(module: ModuleType) -> None:
    """Register a self-contained module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(module)

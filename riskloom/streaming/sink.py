"""A streaming sink that upserts micro-batches into a table."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.runtime import materialize, release, session_settings
from riskloom.sources import files
from riskloom.sources.extracts import stream_extract
from riskloom.sources.upserts import UpsertTable

# Keys are never evicted, so keep state off-heap in RocksDB and checkpoint only each batch's changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """Stream configuration: the Parquet input directory and the output directory for tables and the checkpoint.

    With a trigger `interval` such as `"1 minute"`, the query runs indefinitely; otherwise it processes the
    available data and stops.
    """

    inbox: str
    output_dir: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    @property
    def checkpoint(self) -> str:
        return files.join(self.output_dir, "checkpoint")

    def read(self, spark: SparkSession, extract_name: str) -> DataFrame:
        return stream_extract(spark, self.inbox, extract_name, self.max_files_per_batch)

    def stream_id(self, spark: SparkSession) -> str | None:
        """Return the streaming query ID from the checkpoint metadata, or None if there is no checkpoint."""
        path = files.join(self.checkpoint, "metadata")
        return (
            json.loads(files.read_text(spark, path))["id"]
            if files.exists(spark, path)
            else None
        )


def start_upsert_stream(
    stream_df: DataFrame,
    feed: Feed,
    table: UpsertTable,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    then: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's new and updated rows into `table`.

    If given, `enrich` transforms the rows before the upsert, and `then` is called afterwards with the batch label.
    The checkpoint ensures each row is counted once, and replayed batches keep their label, so writes are idempotent.
    A table written under a different checkpoint is rejected because this checkpoint has no record of its input rows.
    """
    spark = stream_df.sparkSession
    query_id = feed.stream_id(spark)
    if any(
        batch_label.rpartition("-")[0] != query_id for batch_label in table.labels()
    ):
        raise FileExistsError(
            f"{table.folder} was not written under {feed.checkpoint}; restore that or start anew"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"{feed.stream_id(spark)}-batch{batch_id}"
        if table.has(batch_label):
            # A replayed batch must still be evaluated, or Spark will not update its state store.
            batch_df.write.format("noop").mode("append").save()
        elif enrich:
            materialized_df = materialize(batch_df)
            table.upsert(enrich(materialized_df), batch_label)
            release(materialized_df)
        else:
            table.upsert(batch_df, batch_label)
        if then:
            then(batch_label)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.trigger(**trigger)
        .option("checkpointLocation", feed.checkpoint)
        .outputMode("update")
    )
    with session_settings(
        spark,
        {name: spark.conf.get(name, value) for name, value in STATE_DEFAULTS.items()},
    ):
        return writer.foreachBatch(upsert_batch).start()

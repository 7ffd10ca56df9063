"""A keyed, merge-on-read Parquet table that supports upserts.

Each upsert is a regular Spark write of the changed rows to a new versioned directory, so its cost scales with the
batch rather than the table. Readers only use committed directories and keep the latest row per key. An interrupted
write therefore leaves the previous version readable, and replayed batches are detected by their label.
Periodically, an upsert compacts the table into a full snapshot to limit read amplification; earlier directories
are no longer read and may be expired. Concurrent writers are not supported.

Snapshots are hash-partitioned into buckets on the first key, so key lookups only read the matching buckets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.combining import union_with_tag
from riskloom.operators.skew import SkewedGroups
from riskloom.sources import files

BUCKETS_SETTING = "spark.riskloom.tableBuckets"
DEFAULT_BUCKETS = 16

_BUCKET = "key_bucket"
_LAYOUT_FILE = "_layout.json"
_FOLDER_NAME = re.compile(
    r"(?P<number>[0-9]{10})-(?P<kind>snapshot|changes)-(?P<label>[\w.-]+)", re.ASCII
)


class _Commit(NamedTuple):
    path: str
    number: int
    is_snapshot: bool
    label: str


@dataclass(frozen=True)
class UpsertTable:
    spark: SparkSession
    folder: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def exists(self) -> bool:
        return bool(self._current())

    def has(self, batch_label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self._stored(batch_label))

    def labels(self) -> list[str]:
        """Return the labels of committed batches, starting at the latest snapshot."""
        return [commit.label for commit in self._current()]

    def written_by(self, batch_label: str) -> DataFrame:
        """Read the rows written by a committed batch: its changes, or the full table if it wrote a snapshot."""
        [commit] = self._stored(batch_label)
        return (
            self._read_snapshot(commit.path)
            if commit.is_snapshot
            else self.spark.read.parquet(commit.path)
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally semi-joined with `only`, a DataFrame of some or all key columns.

        `only` is evaluated twice, so it should be materialized.
        """
        active_commits = self._current()
        if not active_commits:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        snapshot_df = self._read_snapshot(active_commits[0].path, only)
        versions = [
            snapshot_df,
            *[
                self.spark.read.schema(snapshot_df.schema).parquet(commit.path)
                for commit in active_commits[1:]
            ],
        ]
        if len(versions) == 1:
            return self._matching(snapshot_df, only)
        return self._latest(self._matching(_union_versions(versions), only))

    def upsert(self, df: DataFrame, batch_label: str) -> None:
        """Upsert `df`, which must have one row per key. Do nothing if `batch_label` is already committed."""
        if self.has(batch_label):
            return
        active_commits = self._current()
        is_snapshot = not active_commits or len(active_commits) >= self.snapshot_every
        next_version = max((commit.number for commit in self._writes()), default=0) + 1
        dir_name = f"{next_version:010d}-{'snapshot' if is_snapshot else 'changes'}-{batch_label}"
        if not _FOLDER_NAME.fullmatch(dir_name):
            raise ValueError(
                f"A label may hold only letters, digits, dots, dashes and underscores: {batch_label!r}"
            )
        if active_commits and is_snapshot:
            df = self._latest(_union_versions([self.read(), df]))
        if is_snapshot:
            self._write_snapshot(df, files.join(self.folder, dir_name))
        else:
            df.write.parquet(files.join(self.folder, dir_name))

    def _write_snapshot(self, df: DataFrame, path: str) -> None:
        """Write a snapshot and record its bucket count, so the setting can be increased as the table grows."""
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        layout = {"buckets": num_buckets, "schema": df.schema.jsonValue()}
        files.write_text(self.spark, files.join(path, _LAYOUT_FILE), json.dumps(layout))
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(path, mode="append")

    def _read_snapshot(self, path: str, only: DataFrame | None = None) -> DataFrame:
        layout = json.loads(files.read_text(self.spark, files.join(path, _LAYOUT_FILE)))
        df = self.spark.read.schema(
            StructType.fromJson(layout["schema"]).add(_BUCKET, "integer")
        ).parquet(path)
        if only is not None and self.keys[0] in only.columns:
            matching_buckets = (
                only.select(self._bucket(layout["buckets"])).distinct().collect()
            )
            df = df.filter(
                F.col(_BUCKET).isin([bucket for (bucket,) in matching_buckets])
            )
        return df.drop(_BUCKET)

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID of the first key, hashed as a string so its integer type does not affect the result."""
        return F.pmod(F.hash(F.col(self.keys[0]).cast("string")), F.lit(num_buckets))

    def _matching(self, df: DataFrame, only: DataFrame | None) -> DataFrame:
        if only is None:
            return df
        remaining_keys = [key for key in self.keys if key not in only.columns]
        if not remaining_keys:
            return df.join(only, only.columns, "left_semi")
        # A join on a partial key can be skewed: one applicant, for example, may have any number of credits.
        return SkewedGroups.find(df, only.columns, remaining_keys).join(
            df, only.distinct(), "left_semi"
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        values = F.struct(*versioned_df.drop("_version", *self.keys).columns)
        return (
            versioned_df.groupBy(*self.keys)
            .agg(F.max_by(values, "_version").alias("_row"))
            .select(*self.keys, "_row.*")
        )

    def _stored(self, batch_label: str) -> list[_Commit]:
        return [
            commit
            for commit in self._writes()
            if commit.label == batch_label
            and files.is_complete(self.spark, commit.path)
        ]

    def _current(self) -> list[_Commit]:
        """Return the latest committed snapshot and the changes committed after it."""
        active_commits: list[_Commit] = []
        for commit in reversed(self._writes()):
            if files.is_complete(self.spark, commit.path):
                active_commits.insert(0, commit)
                if commit.is_snapshot:
                    break
        return active_commits

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.folder))
        )
        return [
            _Commit(
                files.join(self.folder, match[0]),
                int(match["number"]),
                match["kind"] == "snapshot",
                match["label"],
            )
            for match in matches
        ]


def _union_versions(versions: Sequence[DataFrame]) -> DataFrame:
    return union_with_tag(dict(enumerate(versions)), "_version")

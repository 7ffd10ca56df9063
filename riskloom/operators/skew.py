"""Detect skewed groups that are too large for one task, and distribute them across tasks.

Group sizes are estimated from a sample, as in Spark's own range partitioning. The estimate only affects
partitioning: every row is processed, and the results do not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import sort_key
from riskloom.functions.names import as_column
from riskloom.functions.scalar import nested_literal
from riskloom.operators.search import with_count_below
from riskloom.runtime import (
    create_local_dataframe,
    inline_or_materialize,
    get_shuffle_partitions,
)

BLOCK_ROWS_CONF_KEY = "spark.riskloom.blockRows"
DEFAULT_BLOCK_ROWS = 60_000
MAX_SKEWED_GROUPS = 4096
MAX_BLOCKS = 8192
SAMPLES_PER_BLOCK = 64
MAX_BROADCAST_ROWS = 10_000
# For short histories, a rollup needs several kilobytes of state per row, however well the shuffle data compresses.
GATHERED_ROWS_PER_TASK = 100_000

# Block id assigned to rows outside the skewed groups.
NON_SKEWED = -1


@dataclass(frozen=True)
class SkewedGroups:
    """The groups of a table that exceed one block, stored as estimated row counts by key hash.

    `row_id` lists the columns that uniquely identify a row within a group. Only the largest `MAX_SKEWED_GROUPS` are
    tracked; any other group is too small a fraction of the table to cause a straggler, and is treated as non-skewed.
    `table_rows` is the table's total row count, if it was computed.
    """

    keys: Sequence[str]
    row_id: Sequence[str]
    sizes: dict[int, float]
    block_rows: float
    table_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_id: Sequence[str] | None = None
    ) -> SkewedGroups:
        """Detect skewed groups by sampling. `row_id` defaults to all columns."""
        sampler = HashSampler.of(df, keys, row_id or df.columns)
        return sampler.largest(df.filter(sampler.picks_row()), F.count("*"))

    @classmethod
    def from_sizes(
        cls,
        summary_df: DataFrame,
        size_col: str,
        keys: Sequence[str],
        row_id: Sequence[str],
    ) -> SkewedGroups:
        """Detect skewed groups without sampling, using the pre-aggregated row counts in `size_col`."""
        return HashSampler(
            keys, row_id, _get_rows_per_block(summary_df), rate=1.0
        ).largest(summary_df, F.sum(size_col))

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds_row(self) -> Column:
        return _hash(self.keys).isin(list(self.sizes))

    def with_blocks(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a block id that increases about every `block_rows` rows within each skewed group, ordered by `row_id`."""
        keyed_df = df.withColumn(
            "_place",
            F.struct(
                _hash(self.keys).alias("group"), sort_key(self.row_id).alias("at")
            ),
        )
        sampler = HashSampler.for_blocks(self.keys, self.row_id, self.block_rows)
        rank = F.row_number().over(
            Window.partitionBy("_place.group").orderBy("_place.at")
        )
        block_id = F.floor(rank / (self.block_rows * sampler.rate))
        sample_df = keyed_df.filter(self.holds_row() & sampler.picks_row()).select(
            "_place", block_id.alias("block")
        )
        block_ends_df = sample_df.groupBy("_place.group", "block").agg(
            F.max("_place").alias("end")
        )

        # There are at most about `MAX_BLOCKS` boundaries. A subquery sends them to the tasks without bloating the plan.
        boundaries_df = inline_or_materialize(
            block_ends_df.agg(F.sort_array(F.collect_list("end")).alias("ends")), 1
        )
        blocks_df = with_count_below(
            keyed_df,
            boundaries_df.scalar(),
            "_place",
            output_col,
            len(boundaries_df.first().ends),
        ).drop("_place")
        return blocks_df.withColumn(
            output_col,
            F.when(self.holds_row(), F.col(output_col)).otherwise(NON_SKEWED),
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Perform a left, semi or anti join, salting skewed keys and replicating their lookup rows for each salt."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        block_counts = {
            str(group_hash): math.ceil(size / self.block_rows)
            for group_hash, size in self.sizes.items()
        }
        num_blocks = nested_literal(block_counts, "map<string,int>")[
            _hash(self.keys).cast("string")
        ]
        num_salts = F.when(self.holds_row(), num_blocks).otherwise(1)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*map(as_column, self.row_id)), num_salts)
        )
        cast_lookup_df = lookup_df.withColumns(
            {key: as_column(key).try_cast(df.schema[key].dataType) for key in self.keys}
        )
        replicated_df = cast_lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def tasks(self, spark: SparkSession) -> int:
        """Return the partition count for non-skewed groups, scaled to keep partition size bounded as the table grows."""
        return max(
            get_shuffle_partitions(spark),
            math.ceil(self.table_rows / GATHERED_ROWS_PER_TASK),
        )

    def gather(self, df: DataFrame) -> list[DataFrame]:
        """Split `df` by skew into parts to aggregate separately, for aggregates whose state is much larger than a row.

        Non-skewed groups are repartitioned by key and need no further shuffle. Skewed groups are not repartitioned:
        there are so few of them that partial aggregation combines almost all their rows before the shuffle.
        """
        non_skewed_df = df.filter(~self.holds_row()) if self else df
        repartitioned_df = non_skewed_df.repartition(
            self.tasks(df.sparkSession), *self.keys
        )
        return (
            [repartitioned_df, df.filter(self.holds_row())]
            if self
            else [repartitioned_df]
        )


@dataclass(frozen=True)
class HashSampler:
    """Samples a fraction `rate` of all rows.

    Sampling uses a deterministic hash, so Spark can push the filter below an aggregation that produces the rows.
    """

    keys: Sequence[str]
    row_id: Sequence[str]
    block_rows: float
    rate: float

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
    ) -> HashSampler:
        return cls.for_blocks(keys, row_id, _get_rows_per_block(df))

    @classmethod
    def for_blocks(
        cls, keys: Sequence[str], row_id: Sequence[str], block_rows: float
    ) -> HashSampler:
        return cls(keys, row_id, block_rows, min(1.0, SAMPLES_PER_BLOCK / block_rows))

    def picks_row(self) -> Column:
        return _hash([*self.keys, *self.row_id]) / 2.0**64 + 0.5 <= self.rate

    def group(self) -> Column:
        return _hash(self.keys)

    def is_heavy(self, sample_count: Column) -> Column:
        return sample_count > self.block_rows * self.rate

    def largest(self, df: DataFrame, count_expr: Column) -> SkewedGroups:
        counts_df = df.groupBy(self.group().alias("group")).agg(
            count_expr.alias("picked")
        )
        skewed_df = counts_df.filter(self.is_heavy(F.col("picked"))).orderBy(
            F.desc("picked"), "group"
        )
        return self.heavy_groups(skewed_df.limit(MAX_SKEWED_GROUPS).collect())

    def heavy_groups(self, sample_counts: Iterable[tuple[int, int]]) -> SkewedGroups:
        sizes = {group_hash: count / self.rate for group_hash, count in sample_counts}
        return SkewedGroups(
            self.keys,
            self.row_id,
            sizes,
            max(self.block_rows, sum(sizes.values()) / MAX_BLOCKS),
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join a lookup table to a DataFrame whose join keys may be skewed.

    A small lookup table is broadcast. Otherwise skewed keys are salted: Spark only splits a skewed join automatically
    when both sides come directly from a shuffle, and a freshly aggregated `lookup_df` does not.
    """
    broadcast_limit = min(MAX_BROADCAST_ROWS, _get_rows_per_block(df))
    lookup_rows = lookup_df.limit(broadcast_limit + 1).collect()
    if len(lookup_rows) <= broadcast_limit:
        return df.join(
            F.broadcast(
                create_local_dataframe(df.sparkSession, lookup_rows, lookup_df.schema)
            ),
            list(keys),
            "left",
        )
    if df.isStreaming:
        return df.join(lookup_df, list(keys), "left")
    return SkewedGroups.find(df, keys, row_id).join(df, lookup_df)


def _get_rows_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONF_KEY, str(DEFAULT_BLOCK_ROWS)))


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *map(as_column, columns))

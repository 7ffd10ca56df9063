"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated for as many full epochs as fit. Its remaining budget goes to
the documents with the smallest sampling keys, where a key is an exponential variate divided by the document's weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.arrays import lengths_to_offsets, iter_text_chunks
from riskloom.llm.frames import left_join_as_struct, map_arrays
from riskloom.llm.words import split_words
from riskloom.runtime import materialize

MIN_WEIGHT, MAX_WEIGHT = 1e-12, 1e12


def mix_sources(
    docs: DataFrame,
    source_weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | str = "size",
    weight: Column | str | None = None,
    source: str = "source",
    identity: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of `share` times the total corpus size.

    `source_weights` has `source` and `weight` columns. The budget is allocated by weight, with each source capped at
    `max_epochs` times its size. Any excess is redistributed, and is dropped only if all sources are capped. A source
    without a positive weight contributes nothing. Null is treated as a regular source.

    Every row is returned with `source_size`, `target` (per source), `copies` and `taken` (copies times size),
    overwriting existing columns with those names. Each source is within half a document of its target. Sampling is
    deterministic given `seed` and the `identity` columns, regardless of partitioning. Rows with the same identity and
    weight tie, and are sampled together as one document. A null or negative size counts as 0, and documents whose
    `weight` is null, NaN or non-positive are sampled last.
    """
    size = F.greatest(as_column(size).cast("long"), F.lit(0))
    source_key = F.struct(as_column(source).alias("source"))
    sampling_key = _log_sampling_key(identity, weight, seed)
    draws = materialize(
        docs.select(
            source_key.alias("key"), size.alias("size"), sampling_key.alias("draw")
        )
    )
    budgets = materialize(
        _compute_source_budgets(draws, source_weights, share, max_epochs)
    )
    sampling_plan = materialize(
        budgets.join(_find_sampling_cutoffs(draws, budgets), "key", "left")
    )

    joined, plan_column = left_join_as_struct(docs, source_key, sampling_plan)
    plan = F.col(plan_column)
    copies = plan["epochs"] + F.when(
        (sampling_key < plan["band_start"]) | (sampling_key <= plan["last_draw"]), 1
    ).otherwise(0)
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * size,
    }
    return joined.withColumns(output_columns).drop(plan_column)


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Repeat each row returned by `mix_sources` `copies` times, adding a zero-based `epoch` column."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def size_and_quality(text: Column | str) -> Column:
    """Return a struct with the text's word count (`size`) and a heuristic `quality` weight that needs no labels.

    The weight is the fraction of words that are alphabetic, not all uppercase, and different from the previous word.
    Both fields are 0 for null or blank text.
    """
    return map_arrays(
        _compute_size_and_quality, as_column(text), "size long, quality double"
    )


def _compute_size_and_quality(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_text_chunks(arrays):
        words, sizes = split_words(texts)
        offsets = lengths_to_offsets(sizes)
        not_repeated = np.ones(len(words) + 1, dtype=bool)
        not_repeated[1:-1] = pc.not_equal(words[1:], words[:-1]).to_numpy(
            zero_copy_only=False
        )
        not_repeated[offsets] = True
        is_regular_word = pc.and_not(
            pc.utf8_is_alpha(words), pc.utf8_is_upper(words)
        ).to_numpy(zero_copy_only=False)
        quality = np.diff(
            lengths_to_offsets(is_regular_word & not_repeated[:-1])[offsets]
        ) / np.maximum(sizes, 1)
        yield pa.StructArray.from_arrays(
            [sizes.astype(np.int64), quality], ["size", "quality"]
        )


def _log_sampling_key(
    identity: Sequence[Column | str], weight: Column | str | None, seed: int
) -> Column:
    """Return the log of the sampling key. It preserves sort order, and weights only shift its distribution."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(as_column, identity)), 12)
        + 0.5
    ) / 2.0**52
    raw_weight = (
        F.lit(1.0)
        if weight is None
        else F.nanvl(as_column(weight).cast("double"), F.lit(0.0))
    )
    return F.log(
        -F.log(uniform)
        / F.least(F.greatest(raw_weight, F.lit(MIN_WEIGHT)), F.lit(MAX_WEIGHT))
    )


def _compute_source_budgets(
    draws: DataFrame, source_weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target size, number of full epochs and remaining budget."""
    weights = (
        source_weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(F.struct(F.col("source").alias("source")).alias("key"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sizes = draws.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(sizes.join(weights, "key", "left").fillna(0.0, ["weight"]))
    limit = F.col("source_size") * float(max_epochs)
    target = F.least(
        limit, F.col("weight") * _solve_size_per_weight(sources, limit, share)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    return sources.select(
        "key",
        "source_size",
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        (target - epochs * F.col("source_size")).alias("remainder"),
        F.sqrt("n_docs").alias("resolution"),
    )


def _solve_size_per_weight(sources: DataFrame, limit: Column, share: float) -> float:
    """Solve for the size allocated per unit of weight, with each source capped at `limit`."""
    size_per_weight = 0.0
    while True:
        is_capped = limit <= F.col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_sampling_cutoffs(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the sampling key cutoffs at which each source's remaining budget is exhausted.

    `band_start` is the first key in the band where the budget runs out. `last_draw` is the last key in that band for
    which at least half of the document fits in the budget.

    The prefix sum runs in two stages: over narrow bands of keys, then within the cutoff band. Each stage sorts about
    sqrt(n) rows for a source of n documents, so no task holds an entire source.
    """
    band = F.struct("key", F.floor(F.col("draw") * F.col("resolution")).alias("number"))
    banded = draws.join(budgets, "key").withColumn("band", band)
    bands = banded.groupBy("band").agg(
        F.sum("size").alias("size"), F.max("remainder").alias("remainder")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("band.key").orderBy("band")
    ) - F.col("size")
    cutoff_bands = materialize(
        bands.withColumn("left", F.col("remainder") - preceding_size)
        .filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))
        .select("band", "left")
    )
    cutoff_draws = (
        banded.join(cutoff_bands, "band")
        .groupBy("key", "left", "draw")
        .agg(F.sum("size").alias("size"))
    )
    within_budget = F.sum("size").over(
        Window.partitionBy("key").orderBy("draw")
    ) - F.col("size") / 2 <= F.col("left")
    return (
        cutoff_draws.withColumn("paid_draw", F.when(within_budget, F.col("draw")))
        .groupBy("key")
        .agg(F.min("draw").alias("band_start"), F.max("paid_draw").alias("last_draw"))
    )

"""Remove boilerplate lines that occur on many distinct sites, using only built-in Spark functions.

A line repeated within one site may be real content, whereas a line shared by many sites is typically a cookie notice
or a licence. Each line's distinct site count is estimated with a HyperLogLog sketch, whose size does not depend on how
often the line occurs, and computed exactly when the estimate is too close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.frames import left_join_as_struct, row_key, unused_column_name
from riskloom.llm.words import WHITESPACE
from riskloom.runtime import materialize

SKETCH_BITS = 12
# Six times the relative standard error of a sketch's estimate.
SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)
TASKS_PER_MERGE = 1024


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove from `text` all occurrences of lines that appear on at least `min_sites` distinct sites.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, and retained lines keep their
    original order and content. Adds `n_lines` and `n_removed_lines`, overwriting existing columns with those names.

    Every row is returned, with empty text if it was all boilerplate. Null text stays null and has zero lines.
    All null sites count as one site. Duplicate rows do not affect site counts and get the same result; ids may be
    duplicated or null.
    """
    occurrences = materialize(
        extract_line_occurrences(docs, id_column=id_column, text=text, site=site)
    )
    removals = (
        occurrences.join(
            find_boilerplate_lines(occurrences, min_sites), "line_hash", "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_set("line_number").alias("line_numbers"))
    )
    joined, removals_column = left_join_as_struct(
        docs, row_key(id_column, text), removals
    )
    lines_column = unused_column_name(joined, "lines")
    lines = F.col(lines_column)
    removed_indices = F.col(removals_column)["line_numbers"]
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_indices),
        lambda i: lines[i],
    )
    output_columns = {
        text: F.when(removed_indices.isNull(), as_column(text)).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)),
    }
    return (
        joined.withColumn(lines_column, _split_lines(text))
        .withColumns(output_columns)
        .drop(lines_column, removals_column)
    )


def extract_line_occurrences(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Return one row per non-blank line, with the document `key`, `site_hash`, `line_number` and `line_hash`."""
    lines = docs.select(
        row_key(id_column, text).alias("key"),
        F.xxhash64(as_column(site)).alias("site_hash"),
        _split_lines(text).alias("all"),
    ).select("key", "site_hash", F.posexplode_outer("all").alias("line_number", "line"))
    line = F.btrim("line", F.lit(WHITESPACE))
    return lines.filter(line != "").select(
        "key", "site_hash", "line_number", F.unhex(F.md5(line)).alias("line_hash")
    )


def build_site_sketches(occurrences: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct sites for each `line_hash`.

    Sketches are merged in two stages so that a line present in every partition does not send them all to one task.
    """
    return (
        occurrences.withColumn(
            "tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
        )
        .groupBy("line_hash", "tasks")
        .agg(F.hll_sketch_agg("site_hash", SKETCH_BITS).alias("sketch"))
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Return a materialized DataFrame with the `line_hash` of every line that occurs on at least `min_sites` sites."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2, as every line is on one site")
    margin = math.ceil(min_sites * SKETCH_ERROR_MARGIN)
    estimates = build_site_sketches(occurrences).select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = materialize(estimates.filter(F.col("sites") >= min_sites - margin))
    exceeds_margin = F.col("sites") > min_sites + margin
    confirmed = (
        occurrences.select("line_hash", "site_hash")
        .distinct()
        .join(candidates.filter(~exceeds_margin), "line_hash")
        # Group by a key other than the join key so that Spark can still split the join's skewed partitions.
        .groupBy(F.hex("line_hash").alias("digits"))
        .count()
        .filter(F.col("count") >= min_sites)
        .select(F.unhex("digits").alias("line_hash"))
    )
    return materialize(
        candidates.filter(exceeds_margin).select("line_hash").union(confirmed)
    )


def _split_lines(text: str) -> Column:
    return F.split(as_column(text), "\n")

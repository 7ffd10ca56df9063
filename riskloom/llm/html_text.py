"""Extract the main content of web pages using shallow text features (based on Kohlschütter et al., 2010).

Only HTML parsing runs in Python. Adjacent-block features, decision tree evaluation and text concatenation are Spark
expressions over each page's block array, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions.names import as_column
from riskloom.llm.arrays import iter_text_chunks
from riskloom.llm.frames import map_arrays, unused_column_name
from riskloom.llm.html_blocks import TextBlock, parse_text_blocks
from riskloom.runtime import cached, create_local_dataframe

CONTENT_MARKER = "¶"

_BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, link_density: double, heading: boolean, furniture: boolean, article: int,"
    " beside_article: boolean>>"
)
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class SplitNode(NamedTuple):
    """An internal decision tree node. Leaves are bools that indicate whether a block is main content."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def create_example_pages(spark: SparkSession) -> DataFrame:
    """Create a small DataFrame of synthetic pages in common layouts, labelled for `fit_block_tree`."""
    pages = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text("utf-8")
        .split("\n\n")
    )
    return create_local_dataframe(spark, [[page] for page in pages], "html string")


def extract_labelled_blocks(pages: DataFrame, html: str = "html") -> DataFrame:
    """Return one feature row per block, with `label` set to 1 if its text starts with `CONTENT_MARKER`."""
    parsed_df, blocks_column = _with_blocks(pages, html)

    def build_row(block: Column, index: Column) -> Column:
        features = (
            value.cast("double").alias(name)
            for name, value in _build_block_features(blocks_column, index).items()
        )
        return F.struct(
            *features,
            block["text"].startswith(CONTENT_MARKER).cast("double").alias("label"),
        )

    return parsed_df.select(F.inline(F.transform(blocks_column, build_row)))


def fit_block_tree(
    pages: DataFrame, *, html: str = "html", max_depth: int = 8, min_leaf: int = 3
) -> SplitNode | bool:
    """Train a decision tree on pages whose main content blocks each start with `CONTENT_MARKER`.

    If no blocks are marked, the tree rejects everything. Each leaf needs at least `min_leaf` blocks to limit overfitting.
    """
    blocks_df = extract_labelled_blocks(pages, html)
    feature_names = blocks_df.drop("label").columns
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=128,
        impurity="entropy",
    )
    with cached(
        blocks_df.select(
            array_to_vector(F.array(*feature_names)).alias("features"), "label"
        )
    ) as training_df:
        labels = [row.label for row in training_df.select("label").distinct().collect()]
        if len(labels) < 2:
            return labels == [1]
        model = classifier.setSeed(0).fit(training_df)
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]), feature_names)


def extract_main_text(
    pages: DataFrame, tree: SplitNode | bool, *, html: str = "html"
) -> DataFrame:
    """Add `text`, the space-joined blocks that `tree` classifies as content, and `n_chars`, its length in code points.

    Existing columns with these names are replaced. Character references are decoded and whitespace is collapsed. No
    page is dropped or truncated. Null pages and pages without main content produce an empty string.
    """
    parsed_df, blocks_column = _with_blocks(pages, html)
    content_blocks = F.filter(
        blocks_column,
        lambda _, index: _tree_to_column(
            tree, _build_block_features(blocks_column, index)
        ),
    )
    extracted_df = parsed_df.withColumn(
        "text", F.array_join(content_blocks["text"], " ")
    ).drop(blocks_column)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _with_blocks(pages: DataFrame, html_column: str) -> tuple[DataFrame, str]:
    """Add an array column of parsed text blocks. Return the DataFrame and the new column's name."""
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def parse_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(arrays):
            yield pa.array(
                [parse_text_blocks(page or "") for page in chunk.to_pylist()],
                arrow_type,
            )

    blocks_column = unused_column_name(pages, "blocks")
    return (
        pages.withColumn(
            blocks_column,
            map_arrays(
                parse_batches, F.make_valid_utf8(as_column(html_column)), _BLOCKS_SCHEMA
            ),
        ),
        blocks_column,
    )


def _build_block_features(blocks_column: str, index: Column) -> dict[str, Column]:
    features = {
        name: F.get(blocks_column, index)[name]
        for name in TextBlock._fields
        if name != "text"
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        for name in ("words", "link_density"):
            features[f"{prefix}_{name}"] = F.coalesce(
                F.get(blocks_column, index + offset)[name], F.lit(0)
            )
    return features


def _tree_to_column(tree: SplitNode | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = features[tree.feature].cast("double") <= tree.threshold
    return F.when(condition, _tree_to_column(tree.at_most, features)).otherwise(
        _tree_to_column(tree.above, features)
    )


def _parse_tree(lines: Iterator[str], feature_names: list[str]) -> SplitNode | bool:
    """Parse a decision tree from its debug string, the only form in which MLlib exposes the nodes to Python.

    Each split consists of an If line, a subtree, an Else line and another subtree.
    """
    line = next(line for line in lines if "Else" not in line)
    if split := _SPLIT_PATTERN.search(line):
        return SplitNode(
            feature_names[int(split[1])],
            float(split[2]),
            _parse_tree(lines, feature_names),
            _parse_tree(lines, feature_names),
        )
    return line.endswith("1.0")

"""Build a tokenised training mix from raw documents. Each stage's output is materialized before the next runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, line_dedup, mixing, quality, simhash
from riskloom.llm.frames import with_struct_fields
from riskloom.llm.queries import (
    load_multilingual_vocabulary,
    train_quality_model,
    read_table,
    assign_round_robin_weights,
)
from riskloom.runtime import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. All documents pass if `sf_dir` has no labels."""
    scored = quality.score_quality(
        _wrap_documents(docs), train_quality_model(docs, sf_dir)
    )
    return scored.filter(F.col("predicted") == 1).select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars`. No rows are dropped; null text stays null."""
    cleaned = line_dedup.remove_boilerplate(_wrap_documents(docs))
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs, max_distance=3, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the mix. Null is treated as a separate source."""
    docs_with_metrics = with_struct_fields(
        _wrap_documents(docs), mixing.size_and_quality("text")
    )
    key_columns = ["doc_id", F.xxhash64("text")]
    mixed = mixing.mix_sources(
        docs_with_metrics,
        assign_round_robin_weights(docs),
        weight="quality",
        identity=key_columns,
    )
    return mixing.explode_epochs(mixed).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and token count. Null text produces no tokens."""
    encoded = bpe.encode(docs, load_multilingual_vocabulary())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`. At most two stage outputs are on disk at a time."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in `document` so operator outputs cannot overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("document"))

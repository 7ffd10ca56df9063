"""Corpus queries with production settings. Each takes a SparkSession and a folder of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bm25,
    bpe,
    html_text,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    substring_dedup,
    url_filter,
)
from riskloom.llm.frames import with_struct_fields
from riskloom.operators.windows import RunningSum, with_window_features
from riskloom.runtime import create_local_dataframe, materialize
from riskloom.sources import files

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Rows whose id is a multiple of this value are used as search queries.
QUERY_SAMPLE_INTERVAL = 20
# The crawl's URL policy, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from quality model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    return quality.fit_quality(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def load_multilingual_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    weight = RunningSum(F.lit(1), finish=lambda row_number: (row_number - 1) % 3 + 1)
    return with_window_features(
        docs.select("source").distinct(), [], ["source"], {"weight": weight}
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, train_quality_model(docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences and return each document's removed spans and a hash of its remaining text."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, for the full text of every 20th document."""
    docs = read_table(spark, folder, "documents")
    return bm25.search(
        bm25.build_index(docs),
        docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0),
        id_column="doc_id",
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in 10 or more sources from every document."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents"), load_multilingual_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the crawl's URL policy and return each page's verdict and matching rule."""
    rules = create_local_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words, including repeats, that each document contributes to a corpus-sized mix."""
    docs = read_table(spark, folder, "documents")
    doc_stats = with_struct_fields(docs, mixing.size_and_quality("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    doc_stats = materialize(
        doc_stats.select("doc_id", "text_hash", "source", "size", "quality")
    )
    mixed = mixing.mix_sources(
        doc_stats,
        assign_round_robin_weights(docs),
        weight="quality",
        identity=["doc_id", "text_hash"],
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, excluding menus, ads and other boilerplate."""
    tree = html_text.fit_block_tree(html_text.create_example_pages(spark))
    extracted = html_text.extract_main_text(read_table(spark, folder, "pages"), tree)
    return extracted.select("page_id", "url", "text", "n_chars")

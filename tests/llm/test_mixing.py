import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.mixing import mix_sources, explode_epochs, size_and_quality
from tests.llm.support import as_multiset, make_dataframe

SIZED = "doc_id long, source string, size long, weight double"
WEIGHTS = "source string, weight double"


def test_matches_per_source_sort_by_sampling_key(spark):
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["mid"] * 500 + ["few"] * 20
    rows = [
        (n, source, rng.randrange(50), rng.choice([0.2, 1.0, 5.0]))
        for n, source in enumerate(sources)
    ]
    weights = make_dataframe(spark, [("hot", 1.0), ("mid", 1.0), ("few", 2.0)], WEIGHTS)
    mixed = mix_sources(make_dataframe(spark, rows, SIZED), weights, weight="weight")
    actual = mixed.withColumn("hash", F.xxhash64(F.lit(0), "doc_id")).collect()

    sizes = {
        name: sum(row[2] for row in rows if row[1] == name) for name in set(sources)
    }
    uncapped_target = (sum(sizes.values()) - 3 * sizes["few"]) / 2
    for name, target in (
        ("hot", uncapped_target),
        ("mid", uncapped_target),
        ("few", 3 * sizes["few"]),
    ):
        epochs, remaining_budget = divmod(target, sizes[name])
        source_rows = (row for row in actual if row.source == name)
        for row in sorted(
            source_rows,
            key=lambda row: -math.log(row.hash % 2**64 / 2**64) / row.weight,
        ):
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert row.taken == row.size * (epochs + (row.size / 2 <= remaining_budget))
            remaining_budget -= row.size


def test_higher_weight_documents_are_sampled_more_often(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size", "1 + id % 2 * 2 AS weight"
    )
    mixed = mix_sources(
        docs, make_dataframe(spark, [("a", 1.0)], WEIGHTS), share=0.25, weight="weight"
    )
    sampling_rates = dict(mixed.groupBy("weight").avg("copies").collect())
    assert 1 - sampling_rates[3] == pytest.approx(
        (1 - sampling_rates[1]) ** 3, abs=0.04
    )
    assert explode_epochs(mixed).count() == 1000


def test_query_meets_targets_and_is_deterministic(spark, small_dir, like_a_cluster):
    mixed = queries.source_mix(spark, small_dir).toPandas()
    sources = mixed.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max", "source_size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mixed["size"].sum())
    assert (
        (sources.taken - sources.target).abs() <= sources["size"] / 2
    ).all() and mixed.copies.max() <= 3
    target_per_weight = sources.target / [
        index % 3 + 1 for index in range(len(sources))
    ]
    assert target_per_weight[sources.target < 3 * sources.source_size].std() < 1e-6
    assert dict(
        queries.source_mix(spark, small_dir).select("doc_id", "taken").collect()
    ) == dict(zip(mixed.doc_id, mixed.taken))


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, None, 10, None),
        (1, "twins", 10, math.nan),
        (1, "twins", 10, math.nan),
        (2, "hollow", None, 1.0),
        (3, "hollow", -5, -1.0),
        (4, "unweighted", 10, math.inf),
    ]
    docs = make_dataframe(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        f"{SIZED}, key int, found int, target int",
    )
    weights = [
        (None, 1.0),
        ("twins", 1.0),
        ("hollow", 9.0),
        ("unweighted", None),
        ("absent", 1.0),
    ]
    mixed = mix_sources(
        docs, make_dataframe(spark, weights, WEIGHTS), weight="weight"
    ).where("key = 1 AND found = 2")
    assert as_multiset(
        mixed.select("doc_id", "source_size", "target", "taken").collect()
    ) == as_multiset(
        [
            (None, 10, 20, 20),
            (1, 20, 20, 10),
            (1, 20, 20, 10),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            (4, 10, 0, 0),
        ]
    )


def test_sizes_and_quality_weights(spark):
    texts = [None, "", " \n", "so so", "so LOUD $$$ calm", "a b " * 300_000]
    metrics = make_dataframe(spark, enumerate(texts), partitions=1).select(
        "doc_id", size_and_quality("text")
    )
    expected = [(0, 0), (0, 0), (0, 0), (2, 0.5), (4, 0.5), (600_000, 1)]
    assert dict(metrics.collect()) == dict(enumerate(expected))


def test_empty_table(spark):
    assert (
        mix_sources(
            make_dataframe(spark, [], SIZED), make_dataframe(spark, [], WEIGHTS)
        ).collect()
        == []
    )

import pytest

from riskloom.operators import quantiles
from tests.support import collect_sorted_rows


def test_rank_error_is_within_tolerance_for_group_spanning_all_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "TASKS_PER_MERGE", 2)
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id % 2 AS key", "if(id % 2 = 0, id, double('NaN')) AS amount"
    )
    assert collect_sorted_rows(
        quantiles.approx_quantiles(df, ["key"], "amount", [0.1, 0.5])
    ) == [
        (0, 200_000, pytest.approx([40_000, 200_000], abs=400)),
        (1, 0, None),
    ]
    assert quantiles.approx_quantiles(df.limit(0), ["key"], "amount", [0.5]).isEmpty()

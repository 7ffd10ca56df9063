"""Streaming queries and incremental merges match a single batch run, regardless of failures and restarts."""

from pathlib import Path

import pytest
from riskloom.queries.inputs import load_history_summaries
from riskloom.runtime import session_settings
from riskloom.streaming import card_refresh, histories
from riskloom.streaming.sink import Feed
from tests.support import NAN, collect_sorted_rows, table


@pytest.fixture
def feed(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield Feed(
            str(tmp_path / "inbox"), str(tmp_path / "output"), max_files_per_batch=1
        )


def append_to_feed(feed, df):
    df.coalesce(1).write.parquet(feed.inbox, mode="append")


def delete_last_checkpoint_commit(feed):
    """Simulate a crash after a batch is written to the sink but before it is committed to the checkpoint."""
    commit = max(Path(feed.output_dir).glob("checkpoint/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def test_payment_batch_replay_is_idempotent(spark, feed):
    schema = "sk_id_curr long, days_instalment double, days_entry_payment double, amt_payment double"
    append_to_feed(
        feed, table(spark, schema, (1, -10.0, -8.0, 10.0), (2, -5.0, None, NAN))
    )
    histories.track_payments(spark, feed).awaitTermination()
    delete_last_checkpoint_commit(feed)
    append_to_feed(feed, table(spark, schema, (1, -4.0, -8.0, 30.0)))
    histories.track_payments(spark, feed).awaitTermination()
    assert collect_sorted_rows(
        histories.payment_statistics_table(spark, feed.output_dir).read()
    ) == [
        (1, 2, 1, -1, 2, 10, 30, 20, 200, 40),
        (2, 1, 0, None, None, None, None, None, None, 0),
    ]


def test_rejects_new_checkpoint_for_existing_table(spark, feed):
    append_to_feed(feed, table(spark, "sk_id_curr long, amt_payment double", (1, 10.0)))
    query = histories.track_payments(spark, feed)
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )

    Path(feed.checkpoint).rename(Path(feed.output_dir, "mislaid"))
    with pytest.raises(FileExistsError, match="payment_statistics"):
        histories.track_payments(spark, feed)


def test_loan_state_handles_late_and_restated_records(spark, feed):
    schema = "sk_id_curr long, sk_id_prev long, seq long, months_balance int, cnt_instalment double, sk_dpd int"
    append_to_feed(feed, table(spark, schema, (1, 7, 5, -1, NAN, 3)))
    histories.track_loan_states(spark, feed).awaitTermination()
    append_to_feed(
        feed, table(spark, schema, (1, 7, 9, -20, 12.0, 90), (1, 7, 4, -1, None, 0))
    )
    histories.track_loan_states(spark, feed).awaitTermination()
    assert collect_sorted_rows(
        histories.loan_state_table(spark, feed.output_dir).read()
    ) == [(1, 7, -1, 12, None, 3, None, None)]


def test_recovers_from_crash_between_bureau_table_writes(spark, feed):
    credits = table(
        spark, "sk_id_bureau long, sk_id_curr long", (10, 1), (11, 1), (12, 2), (13, 3)
    )
    schema = "sk_id_bureau long, months_balance int, status string"
    append_to_feed(
        feed,
        table(
            spark, schema, (10, -3, "0"), (11, -9, "C"), (12, None, None), (99, 0, "5")
        ),
    )
    histories.track_bureau_statuses(spark, feed, credits).awaitTermination()
    append_to_feed(
        feed, table(spark, schema, (10, -2, "1"), (10, -2, "1"), (10, -1, "c"))
    )
    histories.track_bureau_statuses(spark, feed, credits).awaitTermination()

    delete_last_checkpoint_commit(feed)
    max(Path(feed.output_dir).glob("repayment_records/*/_SUCCESS")).unlink()
    histories.track_bureau_statuses(spark, feed, credits).awaitTermination()
    assert collect_sorted_rows(
        histories.repayment_record_table(spark, feed.output_dir).read()
    ) == [
        (1, 2, 5, -1, 0.125, 0.25, 0.5),
        (2, 1, 1, None, 0, 0, 0),
    ]


def test_card_batch_merge_is_idempotent_and_preserves_precision(spark, tmp_path):
    def merge(batch_id, *rows):
        schema = "sk_id_curr long, amt_balance double, amt_credit_limit_actual double, sk_dpd int"
        return card_refresh.merge_statement_batch(
            table(spark, schema, *rows), str(tmp_path), batch_id
        )

    large = 2.0**40
    assert merge(
        "first",
        (1, large - 1, 0.0, 0),
        (1, large, large, 5),
        (2, None, 1.0, None),
        (3, 4.0, 8.0, 0),
    )
    assert merge("second", (1, large + 1, None, 1), (2, 6.0, 3.0, 0), (4, NAN, 0.0, 0))
    assert not merge("second", (1, 0.0, 1.0, 1))
    assert collect_sorted_rows(
        card_refresh.read_card_features(spark, str(tmp_path))
    ) == [
        (1, 3, 2, large - 1, large + 1, large, 1, 3 * large, 1, 1),
        (2, 2, 0, 6, 6, 6, None, 6, 2, 2),
        (3, 1, 0, 4, 4, 4, None, 4, 0.5, 0.5),
        (4, 1, 0, None, None, None, None, 0, None, None),
    ]

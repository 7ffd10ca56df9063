"""End-to-end tests for the batch reporting and streaming file ingestion commands."""

import shutil
from pathlib import Path

import pytest

from riskloom import cli


def list_committed_tables(output_dir):
    return {
        marker.relative_to(output_dir).parts[0]
        for marker in output_dir.rglob("_SUCCESS")
    }


@pytest.mark.parametrize(
    ("arguments", "tables"),
    [
        (["explore"], {"applicant_summary.parquet"}),
        (["report-drift", "--format=csv"], {"drift_bins.csv", "drift_report.csv"}),
        (["merge-cards", "--delivery=first"], {"card_statistics"}),
    ],
    ids=["explore", "report-drift", "merge-cards"],
)
def test_batch_commands_write_expected_tables(
    spark, tiny_dir, tmp_path, arguments, tables
):
    cli.main([*arguments, "--input", tiny_dir, "--output", str(tmp_path)])
    assert list_committed_tables(tmp_path) >= tables


@pytest.mark.parametrize(
    ("command", "extract", "needs_extracts", "table"),
    [
        ("track-payments", "installments_payments", False, "payment_statistics"),
        ("track-loans", "pos_cash_balance", False, "loan_states"),
        ("track-bureau", "bureau_balance", True, "repayment_records"),
        ("score-arrivals", "application_test", True, "scores"),
    ],
)
def test_streaming_commands_write_expected_table(
    spark, tiny_dir, tmp_path, command, extract, needs_extracts, table
):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    inbox_dir.mkdir()
    shutil.copy(Path(tiny_dir, f"{extract}.parquet"), inbox_dir)
    cli.main(
        [
            command,
            f"--inbox={inbox_dir}",
            f"--output={output_dir}",
            *([f"--input={tiny_dir}"] if needs_extracts else []),
        ]
    )
    assert table in list_committed_tables(output_dir)


def test_load_files_quarantines_invalid_rows(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    inbox_dir.mkdir()
    (inbox_dir / "made_up.csv").write_text("SK_ID_CURR,TARGET\n1,0\nno id,1\n")
    cli.main(["load-files", f"--input={inbox_dir}", f"--output={output_dir}"])
    row_counts = {
        name: spark.read.parquet(str(output_dir / name)).count()
        for name in list_committed_tables(output_dir)
    }
    assert row_counts == {"applications.parquet": 1, "quarantine.parquet": 1}

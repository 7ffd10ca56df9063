"""Tests for reading extracts, ingesting files, and writing and upserting tables. All test data is synthetic."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.jobs.ingest import ingest_applications
from riskloom.operators import matrix
from riskloom.queries import encodings, histories, selection, storage
from riskloom.runtime import session_settings
from riskloom.sources.csv_lines import infer_column_types, read_lines
from riskloom.sources.extracts import ExtractError, read_extract, read_labels
from riskloom.sources.schemas import EXTRACT_SCHEMAS, ExtractSchema
from riskloom.sources.tables import FORMATS, Table
from riskloom.sources.upserts import BUCKETS_SETTING, UpsertTable
from tests.support import INF, collect_sorted_rows, table


def test_csv_extract_columns_are_resolved_from_header(spark, tmp_path):
    lines = [
        ",STATUS,MONTHS_BALANCE,Extra.Number,SK_ID_BUREAU,NOTE",
        '0,0 ,-3.0,1e3,9007199254740993,"a ""b"", c\\"',
        '1,"",NA,,2,7',
        "2,,,-inf,3,",
    ]
    (tmp_path / "june_Bureau_Balance.csv").write_text("\r\n".join(lines))
    extract = read_extract(spark, str(tmp_path), "bureau_balance")
    assert extract.schema.simpleString() == (
        "struct<status:string,months_balance:int,extra.number:double,sk_id_bureau:bigint,note:string>"
    )
    assert collect_sorted_rows(extract, "sk_id_bureau") == [
        ("", None, None, 2, "7"),
        (None, None, -INF, 3, None),
        ("0 ", -3, 1000, 9007199254740993, 'a "b", c\\'),
    ]


def test_missing_seq_column_falls_back_to_file_order(spark, tmp_path):
    header = ",".join(EXTRACT_SCHEMAS["installments_payments"].needed)
    lines = [header, *[f"1,1,1,-5,-5,10,{amount}" for amount in range(300)]]
    (tmp_path / "installments_payments.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        payments = read_extract(spark, str(tmp_path), "installments_payments")
        assert [row.amt_payment for row in payments.orderBy("seq").collect()] == list(
            range(300)
        )


@pytest.mark.parametrize("file_format", FORMATS)
def test_part_files_are_ordered_by_name_not_size(spark, tmp_path, file_format):
    extract_dir = tmp_path / f"pos_cash_balance.{file_format}"
    extract_dir.mkdir()
    balances = pd.DataFrame(
        dict.fromkeys(EXTRACT_SCHEMAS["pos_cash_balance"].needed, 1)
        | {"sk_dpd": range(500)}
    )
    balances["name_contract_status"] = ["Active"] * 499 + ["Completed"]
    for i, part in enumerate([balances[:30], balances[30:32], balances[32:]]):
        getattr(part, f"to_{file_format}")(
            extract_dir / f"part-{i}.{file_format}", index=False
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        extract = read_extract(
            spark, str(tmp_path), "pos_cash_balance", ["seq", "sk_dpd"]
        )
        assert collect_sorted_rows(extract) == [(i + 1, i) for i in range(500)]
        assert (
            histories.pos_latest_snapshot(spark, str(tmp_path))
            .first()
            .name_contract_status
            == "Completed"
        )


def test_read_labels_requires_only_two_columns_and_prefers_target_table(
    spark, tmp_path
):
    (tmp_path / "application_train.csv").write_text("SK_ID_CURR,TARGET\n1,0\n")
    assert collect_sorted_rows(read_labels(spark, str(tmp_path))) == [(1, 0)]
    (tmp_path / "target.csv").write_text("TARGET,SK_ID_CURR\n1,3\n0,2\n")
    assert collect_sorted_rows(read_labels(spark, str(tmp_path))) == [(2, 0), (3, 1)]


def test_missing_extract_or_required_column_raises(spark, tmp_path):
    with pytest.raises(ExtractError, match="found 0"):
        read_extract(spark, str(tmp_path), "bureau_balance")
    Table(spark, str(tmp_path), "bureau_balance").write(
        table(spark, "sk_id_bureau long, status string", (1, "C"))
    )
    with pytest.raises(ExtractError, match="lacks the needed columns months_balance"):
        read_extract(spark, str(tmp_path), "bureau_balance")


@pytest.mark.parametrize("line", ["1,soon,C", "1,-1.5,C", "1,-1", "1,-1,C,extra"])
def test_malformed_extract_line_raises(spark, tmp_path, line):
    (tmp_path / "bureau_balance.csv").write_text(
        f"sk_id_bureau,months_balance,status\n{line}\n"
    )
    with pytest.raises(Exception, match="must be of type int|MALFORMED"):
        read_extract(spark, str(tmp_path), "bureau_balance").collect()


def test_header_mismatch_between_part_files_raises(spark, tmp_path):
    extract_dir = tmp_path / "bureau_balance.csv"
    extract_dir.mkdir()
    (extract_dir / "a.csv").write_text("sk_id_bureau,months_balance,status\n1,-1,C\n")
    (extract_dir / "b.csv").write_text("months_balance,sk_id_bureau,status\n-1,1,C\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, str(tmp_path), "bureau_balance").collect()


def test_ingest_accounts_for_every_input_line(spark, tmp_path):
    expected_rejections = {
        'x,"open': "broken quoting",
        "x,1,2": "wrong number of fields",
        "x,1.0": "invalid id",
        "x,NULL": "missing id",
        "NAME,ID": "invalid id",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(["NAME,ID", *['" x, ""y""",1'] * 100, "", *expected_rejections])
    )
    (input_dir / "b.csv").write_text(",id\n0,2\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        for _ in range(2):
            lines = read_lines(spark, str(input_dir))
            report = ingest_applications(
                lines, str(tmp_path), ExtractSchema.declare("id bigint", "name string")
            )

    assert report.lines == {"header": 2, "empty": 1, "rejected": 5, "accepted": 101}
    assert collect_sorted_rows(report.accepted.read()) == [
        ("a.csv", 1, ' x, "y"')
    ] * 100 + [("b.csv", 2, None)]
    assert {
        row.line_text: row.reason for row in report.quarantine.read().collect()
    } == expected_rejections


def test_types_are_inferred_from_fields_of_any_length(spark):
    raw_lines = ["a,b,c,", "1,1,1,1", '2,,1e2,"' + 'long ""text"", ' * 20_000 + '"']
    df = table(
        spark,
        "file_name string, seq long, line_text string",
        *[("f", *line) for line in enumerate(raw_lines)],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(infer_column_types(df), "column_position")
    ] == [
        ("a", "bigint", 2, 0),
        ("b", "double", 2, 1),
        ("c", "double", 2, 0),
        ("Unnamed: 3", "string", 2, 0),
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_feature_table_round_trip(spark, tmp_path, file_format):
    names = [
        "Car, used",
        "car, used",
        ' "x" [é] \\',
        "two\nlines",
        "n#2",
        "long " * 400,
    ]
    rows = [
        (2**62 + 1, [0.1 + 0.2, None, 0.0, 5e-324, -1.7976931348623157e308, 1.0]),
        (2**62 + 2, [None] * 6),
    ]
    features = matrix.with_features(
        table(spark, "id long, features array<double>", *rows), F.col("features"), names
    )
    feature_table = Table(spark, str(tmp_path), "features", file_format)
    feature_table.write(spark.range(5))
    feature_table.write_features(features)
    assert matrix.get_feature_names(feature_table.read_features("id")) == names
    assert collect_sorted_rows(feature_table.read_features("id")) == rows


def test_sorted_export_preserves_order_across_part_files(
    spark, tiny_dir, tmp_path, like_a_cluster
):
    positions = storage.sorted_payment_export(spark, tiny_dir, str(tmp_path))
    parts = [
        pq.read_table(part)
        for part in sorted(tmp_path.glob("sorted_payments.parquet/part-*"))
    ]
    assert len(parts) > 1
    assert (
        parts[0].column_names
        == read_extract(spark, tiny_dir, "installments_payments").columns
    )
    written_seqs = [seq for part in parts for seq in part["seq"].to_pylist()]
    assert written_seqs == [
        row[0] for row in collect_sorted_rows(positions, "row_position")
    ]


def test_downcasting_preserves_values(spark, tiny_dir, tmp_path):
    storage.narrow_types(spark, tiny_dir, str(tmp_path))
    downcast = Table(spark, str(tmp_path), "pos_cash_balance_narrow").read()
    assert dict(downcast.dtypes)["months_balance"] == "tinyint"
    assert collect_sorted_rows(downcast) == collect_sorted_rows(
        read_extract(spark, tiny_dir, "pos_cash_balance")
    )


def test_float_downcasting_preserves_rows_and_other_columns(spark, tiny_dir, tmp_path):
    storage.narrow_floats(spark, tiny_dir, str(tmp_path))
    downcast = Table(spark, str(tmp_path), "bureau_narrow").read()
    original = read_extract(spark, tiny_dir, "bureau")
    assert downcast.dtypes == [
        (name, dtype.replace("double", "float")) for name, dtype in original.dtypes
    ]
    assert (
        downcast.count() == original.count()
        and original.to(downcast.schema).exceptAll(downcast).isEmpty()
    )


def test_one_hot_feature_names_map_to_correct_columns(spark, small_dir, tmp_path):
    counts = dict(
        encodings.one_hot_encode(spark, small_dir, str(tmp_path))
        .groupBy("feature")
        .sum("value")
        .collect()
    )
    encoded = pd.read_parquet(tmp_path / "previous_application_flags.parquet")
    name_mapping = pd.read_parquet(tmp_path / "previous_application_flag_names.parquet")
    assert {
        feature: encoded[column].sum() for feature, column in name_mapping.to_numpy()
    } == counts
    assert (name_mapping.feature != name_mapping.column_name).any()


def test_output_tables_match_reports(spark, tiny_dir, tmp_path):
    def read_output(name):
        return Table(spark, str(tmp_path), name).read()

    train = read_extract(spark, tiny_dir, "application_train")
    report = selection.drop_missing(spark, tiny_dir, str(tmp_path)).where(
        "table_name = 'application_train'"
    )
    dropped = [row.feature for row in report.where("NOT selected").collect()]
    assert (
        dropped
        and read_output("application_train_thinned").columns
        == train.drop(*dropped).columns
    )

    selected = (
        selection.filter_cascade(spark, tiny_dir, str(tmp_path))
        .where("dropped_by IS NULL")
        .collect()
    )
    assert read_output("filtered_features").columns == [
        "sk_id_curr",
        *[row.feature for row in selected],
    ]
    assert (
        read_output("filtered_features").count()
        == read_output("application_train_thinned").count()
        == train.count()
    )

    num_flags = (
        encodings.one_hot_encode(spark, tiny_dir, str(tmp_path))
        .select("feature")
        .distinct()
        .count()
    )
    assert [
        dtype for _, dtype in read_output("previous_application_flags").dtypes[10:]
    ] == ["int"] * num_flags


def test_upserts_update_insert_and_retain_rows_across_snapshots(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {2: None, 3: "c"}, {}, {1: "d"}]
    ):
        target.upsert(
            table(spark, "key int, value string", *updates.items()), f"batch{batch_id}"
        )
        target.upsert(
            table(spark, "key int, value string", (1, "offered again")), "batch0"
        )
        expected |= updates
        assert collect_sorted_rows(target.read()) == sorted(expected.items())
    assert collect_sorted_rows(
        target.read(only=table(spark, "key int", (3,), (3,), (4,)))
    ) == [(3, "c")]


def test_lookup_by_skewed_partial_key(spark, tmp_path, any_block_size):
    target = UpsertTable(spark, str(tmp_path), ["owner", "id"])
    target.upsert(
        spark.range(40).selectExpr("int(id < 30) AS owner", "id", "1 AS value"), "first"
    )
    target.upsert(
        table(spark, "owner int, id long, value int", (1, 0, 2), (0, 39, 2)), "second"
    )
    actual = collect_sorted_rows(
        target.read(only=table(spark, "owner int", (1,), (1,))), "id"
    )
    assert actual == [(1, row_id, 1 if row_id else 2) for row_id in range(30)]


def test_lookup_prunes_unrelated_buckets(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["id"])
    with session_settings(spark, {BUCKETS_SETTING: 8}):
        target.upsert(spark.range(100).withColumn("value", F.lit(1)), "first")
    parts = [
        part
        for part in tmp_path.glob("*/*/part-*")
        if 42 not in pq.ParquetFile(part).read()["id"].to_pylist()
    ]
    assert len(parts) == 7
    for part in parts:
        part.write_bytes(b"deliberately corrupted")
    assert collect_sorted_rows(target.read(only=table(spark, "id int", (42,)))) == [
        (42, 1)
    ]


def test_upsert_accepts_empty_first_batch(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["id"])
    target.upsert(table(spark, "id int, value int"), "first")
    target.upsert(table(spark, "id int, value int", (1, 2)), "second")
    assert (
        collect_sorted_rows(target.read()) == [(1, 2)]
        and target.read(only=table(spark, "id int")).isEmpty()
    )


def test_failed_or_uncommitted_upsert_leaves_table_readable(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["id"])
    target.upsert(spark.range(2).withColumn("value", F.lit(1)), "first")
    with pytest.raises(PySparkException):
        target.upsert(
            spark.range(2).withColumn("value", F.raise_error("stopped").cast("int")),
            "second",
        )
    target.upsert(spark.range(2).withColumn("value", F.lit(2)), "second")
    max(Path(tmp_path).glob("*/_SUCCESS")).unlink()
    assert not target.has("second") and collect_sorted_rows(target.read()) == [
        (0, 1),
        (1, 1),
    ]

    target.upsert(spark.range(1).withColumn("value", F.lit(3)), "second")
    assert collect_sorted_rows(target.read()) == [(0, 3), (1, 1)]

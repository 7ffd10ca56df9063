"""Regression tests for the physical plan properties that let the jobs scale."""

import re

import pytest
from riskloom.operators.aggregation import aggregate_by_spec
from riskloom.queries import applications, histories, loans, profiles, summaries
from riskloom.runtime import session_settings


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (applications.application_ratios, 0),
        (histories.previous_ratios, 0),
        (histories.card_month_features, 1),
        (histories.installment_loan_statistics, 1),
        (histories.previous_rollup, 1),
        (histories.card_rollup, 3),
        (applications.assemble_features, 6),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    assert parse_plan_operators(plan_of(query)).count("Exchange") == shuffles


def test_loan_features_share_one_sort_and_window(plan_of):
    operators = parse_plan_operators(plan_of(histories.installment_rollup))
    assert (operators.count("Sort"), operators.count("Window")) == (1, 1)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            applications.external_score_statistics,
            "sk_id_curr ext_source_1 ext_source_2 ext_source_3",
        ),
        (summaries.group_total, "seq sk_id_curr num_instalment_version amt_payment"),
        (
            loans.status_by_label,
            "seq sk_id_curr sk_id_prev months_balance name_contract_status target",
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(columns.split())


@pytest.mark.parametrize(
    "query", [histories.bureau_rollup, histories.installment_rollup, profiles.histogram]
)
def test_skew_handling_avoids_cross_joins_and_python_udfs(
    plan_of, like_a_cluster, query
):
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan_of(query))

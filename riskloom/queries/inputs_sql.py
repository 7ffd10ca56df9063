"""Shared DuckDB SQL fragments. Each extract is available as a view with the same name."""

from __future__ import annotations

from collections.abc import Callable, Iterable

_APPLICATION_NUMERIC_COLUMNS = """cnt_children cnt_fam_members amt_income_total amt_credit amt_annuity amt_goods_price
    days_birth days_employed days_registration days_id_publish days_last_phone_change own_car_age ext_source_1
    ext_source_2 ext_source_3 device_score region_population_relative region_rating living_area_avg
    living_area_median common_area_avg cnt_bureau_enquiries flag_mobile flag_work_phone flag_extra_document""".split()
_APPLICATION_STRING_COLUMNS = """name_contract_type name_income_type name_education_type name_family_status occupation_type
    organization_type repair_fund_mode weekday_applied flag_own_car""".split()

# Numeric and string attribute columns of each extract, in schema order.
NUMERIC_COLUMNS = {
    "application_train": _APPLICATION_NUMERIC_COLUMNS,
    "application_test": _APPLICATION_NUMERIC_COLUMNS,
    "bureau": """days_credit days_credit_enddate days_enddate_fact credit_day_overdue amt_credit_sum
        amt_credit_sum_debt amt_credit_sum_limit amt_annuity""".split(),
    "bureau_balance": ["months_balance"],
    "previous_application": """days_decision amt_application amt_credit amt_annuity amt_down_payment
        amt_goods_price rate_down_payment cnt_payment""".split(),
    "pos_cash_balance": "months_balance cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def".split(),
    "credit_card_balance": """months_balance amt_balance amt_credit_limit_actual amt_payment_current
        amt_inst_min_regularity amt_drawings_current amt_drawings_atm_current amt_drawings_other_current
        amt_drawings_pos_current cnt_drawings_current cnt_drawings_atm_current cnt_drawings_other_current
        cnt_drawings_pos_current sk_dpd""".split(),
    "installments_payments": """num_instalment_version num_instalment_number days_instalment days_entry_payment
        amt_instalment amt_payment""".split(),
}
STRING_COLUMNS = {
    "application_train": _APPLICATION_STRING_COLUMNS,
    "application_test": _APPLICATION_STRING_COLUMNS,
    "bureau": ["credit_active", "credit_type"],
    "bureau_balance": ["status"],
    "previous_application": """name_contract_type name_client_type name_contract_status code_reject_reason
        name_loan_purpose""".split(),
    "pos_cash_balance": ["name_contract_status"],
    "credit_card_balance": ["name_contract_status"],
    "installments_payments": [],
}


def format_columns(template: str, columns: Iterable[str]) -> str:
    """Substitute each column name for `{0}` in the template and join the results with commas."""
    return ", ".join(template.format(column) for column in columns)


def union(queries: Iterable[str]) -> str:
    return "(" + " UNION ALL BY NAME ".join(f"({query})" for query in queries) + ")"


def union_extracts_sql(
    extract_names: Iterable[str], build_subquery: Callable[[str], str]
) -> str:
    return union(
        f"SELECT '{name}' AS table_name, * FROM {build_subquery(name)}"
        for name in extract_names
    )


def nullify_non_finite_sql(extract: str) -> str:
    """Build a subquery that replaces NaN and infinite values in the extract with nulls."""
    return f"(SELECT * REPLACE ({format_columns('if(isfinite({0}), {0}, NULL) AS {0}', NUMERIC_COLUMNS[extract])}) FROM {extract})"


def unpivot_sql(relation: str, columns: list[str], data_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots `columns` into (`feature`, `value`) rows, keeping the original columns."""
    name_literals = format_columns("'{0}'", columns)
    value_exprs = format_columns("{0}::" + data_type, columns)
    return f"""(SELECT *, unnest([{name_literals}]::VARCHAR[]) AS feature, unnest([{value_exprs}]::{data_type}[]) AS value
        FROM {relation})"""


def number_cells(extract: str) -> str:
    return unpivot_sql(nullify_non_finite_sql(extract), NUMERIC_COLUMNS[extract])


def text_cells(extract: str) -> str:
    return unpivot_sql(extract, STRING_COLUMNS[extract], "VARCHAR")


def quantile_sql(sorted_values: str, step: str, num_steps: int) -> str:
    """Build SQL for the `step / num_steps` quantile of a sorted list, using integer arithmetic for the index."""
    scaled_index = f"((len({sorted_values}) - 1) * {step})"
    lower = f"{sorted_values}[{scaled_index} // {num_steps} + 1]"
    upper = f"{sorted_values}[{scaled_index} // {num_steps} + 2]"
    return f"({lower} + coalesce({upper} - {lower}, 0) * (({scaled_index} % {num_steps}) / {num_steps}))"


APPLICATIONS = union(
    [
        f"SELECT 1 AS is_train, * FROM {nullify_non_finite_sql('application_train')}",
        f"SELECT 0 AS is_train, * FROM {nullify_non_finite_sql('application_test')}",
    ]
)

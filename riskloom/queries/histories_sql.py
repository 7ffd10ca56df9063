"""SQL equivalents of the queries in `histories`."""

from riskloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    unpivot_sql,
    format_columns,
    nullify_non_finite_sql,
)


def last_non_null_sql(relation: str, columns: list[str]) -> str:
    """Build a subquery that selects the last non-null value of each column per loan."""
    last_value_exprs = format_columns(
        "last({0} ORDER BY months_balance NULLS LAST, seq) FILTER ({0} IS NOT NULL) AS {0}",
        columns,
    )
    return f"(SELECT sk_id_curr, sk_id_prev, {last_value_exprs} FROM {relation} GROUP BY ALL)"


def _rollup_sql(source_query: str, categorical_columns: list[str]) -> str:
    """Build SQL for each column's min, max, mean, variance and sum per applicant, one-hot encoding categoricals."""
    numeric_expr = f"COLUMNS(* EXCLUDE ({', '.join(['sk_id_curr', *categorical_columns])}))::DOUBLE"
    return f"""
    WITH records AS ({source_query}),
    levels AS (
        SELECT sk_id_curr, feature, coalesce(value, 'nan') AS own FROM {unpivot_sql("records", categorical_columns, "VARCHAR")}
    ),
    vocabulary AS (SELECT feature, own AS level FROM levels UNION SELECT feature, 'nan' FROM levels),
    features AS (
        SELECT sk_id_curr, feature, value
        FROM (SELECT sk_id_curr, {numeric_expr} FROM records)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
        UNION ALL
        SELECT sk_id_curr, feature || '_' || level, (own = level)::DOUBLE FROM levels JOIN vocabulary USING (feature)
    )
    SELECT sk_id_curr, feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        var_samp(value) AS var_value, coalesce(sum(value), 0) AS sum_value, count(*) AS row_count
    FROM features GROUP BY ALL
    """


def _snapshot_sql(states: str) -> str:
    return f"""
    SELECT *,
        sum(completed_flag) OVER (PARTITION BY sk_id_curr)::BIGINT AS completed_count,
        sum(overdue_flag) OVER (PARTITION BY sk_id_curr)::BIGINT AS overdue_count
    FROM (
        SELECT *,
            if(name_contract_status = 'Completed', 1, 0) AS completed_flag,
            if(sk_dpd_def > 0 AND cnt_instalment_future > 0, 1, 0) AS overdue_flag
        FROM {states}
    )
    """


def _capped_ratio_sql(dpd_column: str) -> str:
    ratio_expr = f"{dpd_column} / nullif(cnt_instalment, 0)"
    return f"""CASE WHEN cnt_instalment = 0 AND {dpd_column} > 0 THEN max({ratio_expr}) OVER ()
        WHEN cnt_instalment = 0 AND {dpd_column} < 0 THEN min({ratio_expr}) OVER () ELSE {ratio_expr} END"""


BUREAU_CREDIT_FEATURES = f"""
SELECT sk_id_bureau, sk_id_curr,
    days_credit - days_credit_enddate AS credit_duration,
    credit_duration AS bureau_credit_enddate_diff,
    days_credit_enddate - days_enddate_fact AS enddate_dif,
    days_credit - days_enddate_fact AS bureau_credit_fact_diff,
    amt_credit_sum / nullif(amt_credit_sum_debt, 0) AS debt_percentage,
    amt_credit_sum - amt_credit_sum_debt AS debt_credit_diff,
    amt_credit_sum / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
    amt_credit_sum_debt / nullif(amt_credit_sum, 0) AS bureau_credit_debt_ratio,
    amt_credit_sum_debt / nullif(amt_credit_sum_limit, 0) AS utilization_ratio,
    if(credit_day_overdue > 0, 1, 0) AS bureau_is_dpd,
    if(credit_day_overdue > 60, 1, 0) AS bureau_is_dpd_over60,
    if(credit_day_overdue > 120, 1, 0) AS bureau_is_dpd_over120,
    avg(days_credit) OVER applicant AS days_credit_mean,
    max(days_credit::DOUBLE) OVER applicant AS last_active_days_credit,
    if(count(days_credit) OVER recent = 12, avg(days_credit) OVER recent, NULL) AS bureau_avg_loan_12m,
    avg(if(amt_credit_sum_debt > 0.5 * amt_credit_sum, 1, 0)) OVER () AS bureau_pct_high_debt_ratio
FROM {nullify_non_finite_sql("bureau")}
WINDOW applicant AS (PARTITION BY sk_id_curr),
    recent AS (PARTITION BY sk_id_curr ORDER BY days_credit NULLS LAST, sk_id_bureau ROWS 11 PRECEDING)
"""

_STATUS_SHARES = ", ".join(
    f"avg(if(status = '{code}', 1, 0)) AS status_{code.lower()}_mean"
    for code in "012345CX"
)

BUREAU_STATUS_PROFILE = f"""
SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
    count(*) AS months_balance_size, avg(months_balance) AS months_balance_mean,
    {_STATUS_SHARES}, avg(if(status IS NULL, 1, 0)) AS status_nan_mean,
    count(*) AS status_c_count, count(*) AS status_x_count, count(*) AS status_nan_count
FROM bureau_balance GROUP BY ALL
"""

BUREAU_ROLLUP = _rollup_sql(
    f"""SELECT * EXCLUDE (sk_id_bureau) FROM {nullify_non_finite_sql("bureau")}
    JOIN ({BUREAU_CREDIT_FEATURES}) USING (sk_id_bureau, sk_id_curr)
    LEFT JOIN ({BUREAU_STATUS_PROFILE}) USING (sk_id_bureau)""",
    STRING_COLUMNS["bureau"],
)

_DRAWING_COLUMNS = [
    "drawings_current",
    "drawings_atm_current",
    "drawings_other_current",
    "drawings_pos_current",
]

CARD_MONTH_FEATURES = f"""
SELECT seq, sk_id_prev, sk_id_curr,
    amt_balance / nullif(amt_credit_limit_actual, 0) AS percentage_loading_of_credit_limit,
    percentage_loading_of_credit_limit AS utilization_rate,
    amt_payment_current / nullif(amt_inst_min_regularity, 0) AS rate_of_payback,
    rate_of_payback AS percentage_of_minimum_payments_missed,
    list_sum([0, {format_columns("amt_{0}", _DRAWING_COLUMNS)}]) AS sum_all_amt_drawings,
    list_sum([0, {format_columns("cnt_{0}", _DRAWING_COLUMNS)}]) AS sum_all_cnt_drawings,
    sum_all_amt_drawings / nullif(sum_all_cnt_drawings, 0) AS ratio_all_amt_drawings_to_all_cnt_drawings,
    if(sk_dpd > 0, 1, 0) AS dpd_flag,
    if(amt_payment_current = amt_inst_min_regularity, 1, 0) AS minimum_payments_only,
    if(amt_balance > amt_credit_limit_actual, 1, 0) AS overlimit_flag,
    if(amt_balance > lag(amt_balance) OVER card, 1, 0) AS increasing_debt_load,
    if(amt_drawings_current > lag(amt_drawings_current) OVER card, 1, 0) AS changes_in_spending_patterns,
    if(cnt_drawings_current > lag(cnt_drawings_current) OVER card, 1, 0) AS rapid_account_turnover
FROM {nullify_non_finite_sql("credit_card_balance")}
WINDOW card AS (PARTITION BY sk_id_prev ORDER BY months_balance NULLS LAST, seq)
"""

CARD_ROLLUP = _rollup_sql(
    f"""SELECT * EXCLUDE (seq, sk_id_prev) FROM {nullify_non_finite_sql("credit_card_balance")}
    JOIN ({CARD_MONTH_FEATURES}) USING (seq, sk_id_prev, sk_id_curr)""",
    STRING_COLUMNS["credit_card_balance"],
)

INSTALLMENT_PAYMENT_FEATURES = f"""
SELECT seq, sk_id_prev, sk_id_curr,
    days_entry_payment - days_instalment AS timing_diff,
    timing_diff AS dpd_diff,
    days_entry_payment / nullif(days_instalment, 0) AS dpd_ratio,
    amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
    amt_instalment - amt_payment AS payment_diff,
    if(timing_diff > 0, 1, 0) AS due_flag,
    coalesce(num_instalment_version - lag(num_instalment_version) OVER loan, 0) AS version_change,
    coalesce(days_entry_payment - lag(days_entry_payment) OVER loan, 0) AS payment_regularity,
    if(count(amt_payment) OVER recent = 3, avg(amt_payment) OVER recent, 0) AS moving_avg_payment,
    if(count(amt_instalment) OVER recent = 3, avg(amt_instalment) OVER recent, 0) AS moving_avg_instalment,
    if(amt_payment IS NULL, 0, sum(amt_payment) OVER loan) AS total_paid_so_far,
    if(amt_instalment IS NULL, 0, sum(amt_instalment) OVER loan) AS total_instalment_so_far,
    count(*) FILTER (days_entry_payment > 0) OVER () AS delayed_payment_count,
    count(*) FILTER (num_instalment_version > 1) OVER () AS version_payment_interaction
FROM {nullify_non_finite_sql("installments_payments")}
WINDOW loan AS (PARTITION BY sk_id_prev ORDER BY days_instalment NULLS LAST, seq),
    recent AS (PARTITION BY sk_id_prev ORDER BY days_instalment NULLS LAST, seq ROWS 2 PRECEDING)
"""

_AGG_IN_DUE_ORDER = (
    "{0}({1} ORDER BY days_instalment NULLS LAST, seq) FILTER ({1} IS NOT NULL)"
)

INSTALLMENT_LOAN_STATISTICS = f"""
SELECT sk_id_prev, count(*) AS installment_count,
    coalesce(stddev_samp(amt_payment), 0) AS payment_volatility,
    coalesce(stddev_samp(amt_instalment), 0) AS instalment_volatility,
    {_AGG_IN_DUE_ORDER.format("first", "days_entry_payment")} - {_AGG_IN_DUE_ORDER.format("first", "days_instalment")}
        AS installment_first_due_diff,
    {_AGG_IN_DUE_ORDER.format("last", "days_entry_payment")} - {_AGG_IN_DUE_ORDER.format("last", "days_instalment")}
        AS installment_last_due_diff,
    {format_columns("{0}(days_entry_payment) - {0}(days_instalment) AS due_diff_{0}", ["mean", "max", "min"])},
    var_samp(days_entry_payment) - var_samp(days_instalment) AS due_diff_var
FROM {nullify_non_finite_sql("installments_payments")} GROUP BY ALL
"""

INSTALLMENT_ROLLUP = _rollup_sql(
    f"""SELECT * EXCLUDE (seq, sk_id_prev)
        REPLACE ({format_columns("if({0} < 0, {0}, NULL) AS {0}", ["days_instalment", "days_entry_payment"])})
    FROM {nullify_non_finite_sql("installments_payments")}
    JOIN ({INSTALLMENT_PAYMENT_FEATURES}) USING (seq, sk_id_prev, sk_id_curr)
    JOIN ({INSTALLMENT_LOAN_STATISTICS}) USING (sk_id_prev)""",
    [],
)

POS_MONTH_FEATURES = f"""
SELECT seq, sk_id_prev, sk_id_curr,
    cnt_instalment - cnt_instalment_future AS cnt_instalment_diff,
    sk_dpd::DOUBLE - sk_dpd_def AS dpd,
    if(sk_dpd > 0, 1, 0) AS dpd_flag,
    if(sk_dpd_def > 0, 1, 0) AS dpd_def_flag,
    {_capped_ratio_sql("sk_dpd")} AS overdue_ratio,
    {_capped_ratio_sql("sk_dpd_def")} AS overdue_def_ratio
FROM {nullify_non_finite_sql("pos_cash_balance")}
"""

_POS_ATTRIBUTES = (
    NUMERIC_COLUMNS["pos_cash_balance"] + STRING_COLUMNS["pos_cash_balance"]
)
_POS_DERIVED = [
    "cnt_instalment_diff",
    "dpd",
    "dpd_flag",
    "dpd_def_flag",
    "overdue_ratio",
    "overdue_def_ratio",
]
_POS_MONTHS = f"(FROM {nullify_non_finite_sql('pos_cash_balance')} JOIN ({POS_MONTH_FEATURES}) USING (seq, sk_id_prev, sk_id_curr))"

LOAN_STATES = last_non_null_sql(
    nullify_non_finite_sql("pos_cash_balance"), _POS_ATTRIBUTES
)
DERIVED_LOAN_STATES = _snapshot_sql(
    last_non_null_sql(_POS_MONTHS, _POS_ATTRIBUTES + _POS_DERIVED)
)

POS_LATEST_SNAPSHOT = _snapshot_sql(LOAN_STATES)

POS_ROLLUP = " UNION ALL ".join(
    f"SELECT sk_id_curr, '{scope}' AS scope, * EXCLUDE (sk_id_curr) FROM ({_rollup_sql(query, STRING_COLUMNS['pos_cash_balance'])})"
    for scope, query in {
        "pos": f"SELECT * EXCLUDE (seq, sk_id_prev) FROM {_POS_MONTHS}",
        "pos_filter": f"SELECT * EXCLUDE (sk_id_prev) FROM ({DERIVED_LOAN_STATES})",
    }.items()
)

PREVIOUS_RATIOS = f"""
SELECT sk_id_prev, sk_id_curr,
    amt_down_payment / nullif(amt_credit, 0) AS ratio_down_payment_to_credit,
    amt_credit / nullif(amt_goods_price, 0) AS ratio_credit_to_goods,
    amt_annuity / nullif(amt_credit, 0) AS ratio_annuity_to_credit,
    amt_application / nullif(amt_credit, 0) AS ratio_application_to_credit,
    amt_application / nullif(amt_goods_price, 0) AS ratio_application_to_goods,
    amt_down_payment / nullif(amt_goods_price, 0) AS ratio_down_payment_to_goods,
    amt_down_payment / nullif(amt_annuity, 0) AS ratio_down_payment_to_annuity,
    amt_application / nullif(amt_annuity, 0) AS ratio_application_to_annuity,
    amt_credit / nullif(amt_annuity, 0) AS ratio_credit_to_annuity,
    amt_goods_price / nullif(amt_annuity, 0) AS ratio_goods_to_annuity,
    amt_application / nullif(amt_down_payment, 0) AS ratio_application_to_down_payment,
    amt_credit / nullif(amt_down_payment, 0) AS ratio_credit_to_down_payment,
    ratio_application_to_credit AS app_credit_perc,
    ratio_application_to_credit AS app_credit_ratio,
    (amt_credit - amt_application) / nullif(amt_application, 0) * 100 AS amt_diff_percent,
    amt_annuity * cnt_payment AS annuity_payment_product,
    floor(days_decision / 365)::INTEGER AS days_decision_year,
    nullif(name_contract_type, 'XNA') || '_' || nullif(name_client_type, 'XNA') AS contract_client_type,
    if(amt_down_payment > 10000, 1, 0) AS high_down_payment,
    if(amt_goods_price IS NULL, 1, 0) AS missing_amt_goods_price
FROM {nullify_non_finite_sql("previous_application")}
"""

PREVIOUS_OUTCOMES = """
SELECT sk_id_curr, count(*) AS prev_count,
    if(last(name_contract_status ORDER BY sk_id_prev) = 'Approved', 1, 0) AS prev_lastest_approved,
    if(last(name_contract_status ORDER BY sk_id_prev) = 'Refused', 1, 0) AS prev_lastest_refused,
    if(last(name_contract_status ORDER BY sk_id_prev) = 'Canceled', 1, 0) AS prev_lastest_canceled,
    if(last(name_contract_status ORDER BY sk_id_prev) = 'Unused offer', 1, 0) AS prev_lastest_unused,
    avg(if(name_contract_status = 'Approved', 1, 0)) AS prev_approved_perc,
    avg(if(name_contract_status = 'Refused', 1, 0)) AS prev_refused_perc
FROM previous_application GROUP BY ALL
"""

PREVIOUS_ROLLUP = _rollup_sql(
    f"""SELECT * EXCLUDE (sk_id_prev) REPLACE ({format_columns("nullif({0}, 'XNA') AS {0}", STRING_COLUMNS["previous_application"])})
    FROM {nullify_non_finite_sql("previous_application")} JOIN ({PREVIOUS_RATIOS}) USING (sk_id_prev, sk_id_curr)""",
    [*STRING_COLUMNS["previous_application"], "contract_client_type"],
)

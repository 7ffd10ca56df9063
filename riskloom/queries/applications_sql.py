"""DuckDB reference SQL for the queries in `applications`."""

from riskloom.plans.screening import HISTORY_PREFIXES
from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    format_columns,
    nullify_non_finite_sql,
)

_NUMBERS = NUMERIC_COLUMNS["application_train"]
_TEXTS = STRING_COLUMNS["application_train"]
_CLEAN_STRING_EXPRS = format_columns(
    "if({0} IN ('XNA', 'Unknown', 'not specified'), NULL, {0}) AS {0}", _TEXTS
)
_CLEAN_NUMERIC_EXPRS = ", ".join(
    f"if({name} < 0, {name}, NULL) AS {name}" if "days" in name else name
    for name in _NUMBERS
)

APPLICATION_CLEAN = f"SELECT sk_id_curr, is_train, target, {_CLEAN_STRING_EXPRS}, {_CLEAN_NUMERIC_EXPRS} FROM {APPLICATIONS}"

APPLICATION_RATIOS = f"""
SELECT sk_id_curr, is_train,
    days_employed / days_birth AS days_employed_perc,
    days_employed_perc AS employed_to_birth_ratio,
    days_employed_perc AS new_days_employed_perc,
    amt_income_total / nullif(amt_credit, 0) AS income_credit_perc,
    amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_perc,
    annuity_income_perc AS annuity_to_income_ratio,
    annuity_income_perc AS debt_burden,
    amt_annuity / nullif(amt_credit, 0) AS payment_rate,
    amt_credit / nullif(amt_annuity, 0) AS new_payment_rate,
    new_payment_rate AS credit_to_annuity_ratio,
    cnt_children / nullif(cnt_fam_members, 0) AS children_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
    credit_to_goods_ratio AS loan_ur,
    (amt_credit - amt_goods_price) / nullif(amt_goods_price, 0) AS credit_goods_price_ratio1,
    amt_credit / nullif(amt_income_total, 0) AS credit_to_income_ratio,
    amt_income_total / days_employed AS income_to_employed_ratio,
    amt_income_total / days_birth AS income_to_birth_ratio,
    days_id_publish / days_birth AS id_to_birth_ratio,
    own_car_age / days_birth AS car_to_birth_ratio,
    own_car_age / days_employed AS car_to_employed_ratio,
    days_last_phone_change / days_birth AS phone_to_birth_ratio,
    new_payment_rate / days_birth AS debt_burden_per_life_day,
    trunc(days_birth / -365)::INTEGER AS age
FROM ({APPLICATION_CLEAN})
"""

EXTERNAL_SCORE_STATISTICS = f"""
SELECT sk_id_curr, is_train,
    list_avg(ratings) AS ext_source_mean,
    list_min(ratings) AS ext_source_min,
    list_max(ratings) AS ext_source_max,
    list_stddev_samp(ratings) AS ext_source_std,
    ext_source_1 * ext_source_2 * ext_source_3 AS ext_source_prod,
    2 * ext_source_1 + 3 * ext_source_2 + ext_source_3 AS ext_source_weighted
FROM (SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS ratings FROM {APPLICATIONS})
"""

INCOME_TO_PEER_MEDIAN = f"""
WITH cleaned AS ({APPLICATION_CLEAN}),
peers AS (
    SELECT organization_type, name_education_type, median(amt_income_total) AS peer_median FROM cleaned GROUP BY ALL
)
SELECT sk_id_curr, is_train, peer_median, amt_income_total / nullif(peer_median, 0) AS income_ratio
FROM cleaned LEFT JOIN peers USING (organization_type, name_education_type)
"""


def history_joins_sql(statistics: list[str]) -> str:
    """Build LEFT JOIN clauses that add each history's row count and numeric column statistics per applicant."""
    joins = []
    for extract, prefix in HISTORY_PREFIXES.items():
        agg_exprs = [
            format_columns(
                f"{name}({{0}})::DOUBLE AS {prefix}{{0}}_{name}",
                NUMERIC_COLUMNS[extract],
            )
            for name in statistics
        ]
        summary_sql = f"SELECT sk_id_curr, count(*)::DOUBLE AS {prefix}count, {', '.join(agg_exprs)} FROM {nullify_non_finite_sql(extract)}"
        joins.append(f"LEFT JOIN ({summary_sql} GROUP BY ALL) USING (sk_id_curr)")
    return "\n".join(joins)


ASSEMBLE_FEATURES = f"""
SELECT *
FROM (SELECT sk_id_curr, is_train, {format_columns("{0}::DOUBLE AS app_{0}", _NUMBERS)} FROM ({APPLICATION_CLEAN}))
{history_joins_sql(["mean"])}
"""

"""SQL equivalents of the queries in `loans`."""

from riskloom.queries.histories_sql import DERIVED_LOAN_STATES, LOAN_STATES
from riskloom.queries.inputs import POS
from riskloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    unpivot_sql,
    format_columns,
    nullify_non_finite_sql,
)
from riskloom.queries.profiles_sql import box_summary_sql

_LABELLED_STATES = f"(FROM {LOAN_STATES} JOIN (SELECT sk_id_curr, target FROM application_train) USING (sk_id_curr))"
_UNPIVOTED_STATES = unpivot_sql(_LABELLED_STATES, NUMERIC_COLUMNS[POS])
_VARIANCE_FILTER = "QUALIFY var_samp(value) OVER (PARTITION BY feature) > 0.1"

_LOAN_COUNTS = f"""(
SELECT sk_id_curr, count(*) AS loans, max(completed_count) AS completed, max(overdue_count) AS overdue,
    sum(dpd_flag)::BIGINT AS dpd, sum(dpd_def_flag)::BIGINT AS dpd_def
FROM ({DERIVED_LOAN_STATES}) GROUP BY ALL
)"""

_WINSORIZED_VALUES = f"""(
SELECT sk_id_curr, sk_id_prev, target, feature,
    CASE WHEN spread > 0.1 AND value < low THEN low WHEN spread > 0.1 AND value > high THEN high ELSE value END AS value
FROM {_UNPIVOTED_STATES} JOIN (
    SELECT feature, var_samp(value) AS spread, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
    FROM {_UNPIVOTED_STATES} GROUP BY ALL
) USING (feature)
)"""

_MONTHLY_STATISTICS = """coalesce(min({0}), 0)::DOUBLE AS {0}_min, coalesce(max({0}), 0)::DOUBLE AS {0}_max,
    coalesce(avg({0}), 0) AS {0}_mean, coalesce(stddev_samp({0}), 0) AS {0}_std"""

COUNT_DISTRIBUTION = f"""
SELECT measure, loan_count, sum(loans)::BIGINT AS n_loans
FROM {_LOAN_COUNTS} UNPIVOT (loan_count FOR measure IN (completed, overdue, dpd, dpd_def))
GROUP BY measure, loan_count
QUALIFY measure = 'completed' OR loan_count > min(loan_count) OVER (PARTITION BY measure)
"""

POS_SUMMARY = f"""
SELECT * FROM (
    SELECT sk_id_curr, completed AS completed_count, overdue AS overdue_count, dpd AS dpd_flag_count,
        dpd_def AS dpd_def_flag_count
    FROM {_LOAN_COUNTS} SEMI JOIN application_train USING (sk_id_curr)
) JOIN (
    SELECT sk_id_curr, {format_columns(_MONTHLY_STATISTICS, [*NUMERIC_COLUMNS[POS], "dpd", "overdue_ratio", "overdue_def_ratio"])}
    FROM (
        SELECT *, sk_dpd::DOUBLE - sk_dpd_def AS dpd, sk_dpd / nullif(cnt_instalment, 0) AS overdue_ratio,
            sk_dpd_def / nullif(cnt_instalment, 0) AS overdue_def_ratio
        FROM {nullify_non_finite_sql(POS)}
    ) GROUP BY ALL
) USING (sk_id_curr)
"""

STATUS_BY_LABEL = f"""
SELECT name_contract_status, target, count(*) AS n_loans
FROM {_LABELLED_STATES} WHERE name_contract_status IS NOT NULL GROUP BY ALL
"""

BOX_SUMMARY_BY_LABEL = box_summary_sql(
    f"(FROM {_UNPIVOTED_STATES} {_VARIANCE_FILTER})", "feature, target"
)

WINSORIZE = f"""
SELECT sk_id_curr, sk_id_prev, {format_columns("max(value) FILTER (feature = '{0}') AS {0}", NUMERIC_COLUMNS[POS])}
FROM {_WINSORIZED_VALUES} GROUP BY ALL
"""

DENSITY_BY_LABEL = f"""
WITH known AS (SELECT feature, target, value FROM {_WINSORIZED_VALUES} WHERE value IS NOT NULL {_VARIANCE_FILTER}),
grid AS (
    SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS width, min(value) - 3 * width AS low,
        max(value) + 3 * width AS high, unnest(range(200))::INTEGER AS grid_point
    FROM known GROUP BY feature, target HAVING min(value) < max(value)
)
SELECT feature, target, grid_point, x, avg(exp(-pow((x - value) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS density
FROM (SELECT *, low + (high - low) * grid_point / 199 AS x FROM grid) JOIN known USING (feature, target) GROUP BY ALL
"""

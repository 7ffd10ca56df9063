"""SQL equivalents of the queries in `summaries`."""

from riskloom.queries.inputs import (
    BUREAU,
    BUREAU_BALANCE,
    CARD,
    HISTORIES,
    PAYMENTS,
    POS,
    PREVIOUS,
)
from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    format_columns,
    nullify_non_finite_sql,
    union,
)

_NUMERIC_SUMMARY = """min({0})::DOUBLE AS {0}_min, max({0})::DOUBLE AS {0}_max, avg({0}) AS {0}_mean,
    coalesce(sum({0}), 0)::DOUBLE AS {0}_sum"""
_MODE = "first({0} ORDER BY {0}_copies DESC, {0})"
_STRING_SUMMARY = (
    _MODE + " AS {0}_mode, count(DISTINCT {0}) AS {0}_nunique, count({0}) AS {0}_count"
)


def _with_value_counts_sql(extract: str, key: str, columns: list[str]) -> str:
    """Build a subquery that adds, for each of `columns`, the frequency of the row's value within its `key` group."""
    count_exprs = format_columns(
        "count({0}) OVER (PARTITION BY " + key + ", {0}) AS {0}_copies", columns
    )
    return f"(SELECT *, {count_exprs} FROM {nullify_non_finite_sql(extract)})"


def _referential_integrity_sql(child_table: str, key: str, parent_table: str) -> str:
    is_orphan = f"{key} NOT IN (SELECT {key} FROM {parent_table})"
    return f"""
    SELECT '{child_table}' AS child_table, '{key}' AS link_column, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
        count(*) FILTER ({is_orphan}) AS orphan_rows, count(DISTINCT {key}) FILTER ({is_orphan}) AS orphan_keys,
        (SELECT count(DISTINCT {key}) FROM {parent_table} ANTI JOIN {child_table} USING ({key})) AS childless_parents
    FROM {child_table}
    """


ROLLUP_BY_LOAN = f"""
SELECT sk_id_prev, arg_min(sk_id_curr, seq) AS sk_id_curr,
    {format_columns(_NUMERIC_SUMMARY, NUMERIC_COLUMNS[POS])}, {format_columns(_STRING_SUMMARY, STRING_COLUMNS[POS])}
FROM {_with_value_counts_sql(POS, "sk_id_prev", STRING_COLUMNS[POS])} GROUP BY sk_id_prev
"""

ROLLUP_BY_APPLICANT = f"""
SELECT sk_id_curr, {format_columns(_NUMERIC_SUMMARY, ["sk_id_prev", *NUMERIC_COLUMNS[PREVIOUS]])}, {format_columns(_STRING_SUMMARY, STRING_COLUMNS[PREVIOUS])}
FROM {_with_value_counts_sql(PREVIOUS, "sk_id_curr", STRING_COLUMNS[PREVIOUS])} GROUP BY sk_id_curr
"""

GROUP_AND_MERGE = f"""
SELECT * FROM (SELECT sk_id_curr, target FROM application_train) LEFT JOIN (
    SELECT sk_id_curr, count(*) AS ins_sk_id_prev_size, count(DISTINCT sk_id_prev) AS ins_sk_id_prev_nunique,
        count(amt_payment) AS ins_amt_payment_count, coalesce(sum(amt_payment), 0) AS ins_amt_payment_sum,
        avg(amt_payment) AS ins_amt_payment_mean, median(amt_payment) AS ins_amt_payment_median,
        stddev_samp(amt_payment) AS ins_amt_payment_std,
        min(days_entry_payment) AS ins_days_entry_payment_min, max(days_entry_payment) AS ins_days_entry_payment_max,
        {_MODE.format("num_instalment_version")} AS ins_num_instalment_version_mode
    FROM {_with_value_counts_sql(PAYMENTS, "sk_id_curr", ["num_instalment_version"])} GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

GROUP_TOTAL = f"""
SELECT seq, sk_id_curr, coalesce(sum(amt_payment) OVER (PARTITION BY sk_id_curr), 0) AS applicant_paid,
    CASE WHEN num_instalment_version IS NOT NULL
        THEN coalesce(sum(amt_payment) OVER (PARTITION BY sk_id_curr, num_instalment_version), 0) END AS version_paid
FROM {nullify_non_finite_sql(PAYMENTS)}
"""

HISTORY_LABEL_SPLIT = """
SELECT sk_id_curr, target IS NOT NULL AS labelled, target, bur_count, prev_count, pos_count, cc_count, install_count
FROM (SELECT sk_id_curr, count(*) AS bur_count FROM bureau GROUP BY ALL)
FULL JOIN (SELECT sk_id_curr, count(*) AS prev_count FROM previous_application GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS pos_count FROM pos_cash_balance GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS cc_count FROM credit_card_balance GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS install_count FROM installments_payments GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN application_train USING (sk_id_curr)
"""

HISTORY_LINK_CHECK = "SELECT * FROM " + union(
    [
        *[
            _referential_integrity_sql(child, "sk_id_curr", APPLICATIONS)
            for child in HISTORIES
        ],
        *[
            _referential_integrity_sql(child, "sk_id_prev", PREVIOUS)
            for child in (POS, CARD, PAYMENTS)
        ],
        _referential_integrity_sql(BUREAU_BALANCE, "sk_id_bureau", BUREAU),
    ]
)

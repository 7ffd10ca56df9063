"""DuckDB reference SQL for the queries in `encodings` that have a uniquely defined result."""

from riskloom.queries.inputs import PREVIOUS, TEST, TRAIN
from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    unpivot_sql,
    format_columns,
    number_cells,
    quantile_sql,
    text_cells,
)

_SMOOTHED_WOE = """ln(((events + 1e-10) / (greatest(n, 1) + 1e-10))
    / (SELECT (avg(target) + 0.5) / nullif(1 - avg(target), 0) FROM application_train))"""
_BIN_JOIN_CONDITION = "cell.feature = bins.feature AND value BETWEEN lower_edge AND upper_edge AND (value > lower_edge OR bin = 0)"


def _decile_bins_sql(relation: str) -> str:
    return f"""(
    SELECT feature, (row_number() OVER edges - 1)::INTEGER AS bin, edge AS lower_edge,
        lead(edge) OVER edges AS upper_edge
    FROM (
        SELECT DISTINCT feature, {quantile_sql("ordered", "step", 10)} AS edge
        FROM (
            SELECT feature, list(value ORDER BY value) AS ordered, unnest(range(11)) AS step
            FROM {relation} WHERE value IS NOT NULL GROUP BY feature
        )
    )
    WINDOW edges AS (PARTITION BY feature ORDER BY edge)
    QUALIFY upper_edge IS NOT NULL
    )"""


ONE_HOT_ENCODE = f"""
WITH levels AS (SELECT sk_id_prev, feature AS name, coalesce(value, 'nan') AS own FROM {text_cells(PREVIOUS)}),
vocabulary AS (SELECT name, own AS level FROM levels UNION SELECT name, 'nan' FROM levels)
SELECT sk_id_prev, name || '_' || level AS feature, (own = level)::INTEGER AS value
FROM levels JOIN vocabulary USING (name)
"""

QUANTILE_BINS = f"""
SELECT bins.*, count(*) FILTER (is_train = 1) AS n_train, count(*) FILTER (is_train = 0) AS n_test
FROM {_decile_bins_sql(number_cells(TRAIN))} AS bins LEFT JOIN {unpivot_sql(APPLICATIONS, NUMERIC_COLUMNS[TRAIN])} AS cell ON {_BIN_JOIN_CONDITION}
GROUP BY ALL
"""

WOE_CATEGORICAL = f"""
SELECT *, {_SMOOTHED_WOE} AS woe FROM (
    SELECT feature, coalesce(value, 'Missing') AS category, count(*) AS n, sum(target)::BIGINT AS events
    FROM {text_cells(TRAIN)} GROUP BY ALL
)
"""

WOE_NUMERIC = f"""
WITH fills AS (SELECT feature, max(value) + 1 AS fill_value FROM {number_cells(TRAIN)} GROUP BY ALL),
filled AS (
    SELECT feature, target, coalesce(value, fill_value) AS value FROM {number_cells(TRAIN)} JOIN fills USING (feature)
),
bins AS (SELECT * FROM {_decile_bins_sql("filled")} JOIN fills USING (feature))
SELECT *, {_SMOOTHED_WOE} AS woe FROM (
    SELECT bins.*, count(target) AS n, count(*) FILTER (target = 1) AS events
    FROM bins LEFT JOIN filled AS cell ON {_BIN_JOIN_CONDITION} GROUP BY ALL
)
"""

WOE_ENCODE = f"""
WITH bins AS ({WOE_NUMERIC}),
cell AS (
    SELECT sk_id_curr, feature, coalesce(value, fill_value) AS value
    FROM {number_cells(TEST)} LEFT JOIN (SELECT DISTINCT feature, fill_value FROM bins) USING (feature)
),
scores AS (
    SELECT sk_id_curr, cell.feature, woe FROM cell LEFT JOIN bins ON {_BIN_JOIN_CONDITION}
    UNION ALL
    SELECT sk_id_curr, feature, woe
    FROM (SELECT *, coalesce(value, 'Missing') AS category FROM {text_cells(TEST)})
    JOIN ({WOE_CATEGORICAL}) USING (feature, category)
)
SELECT sk_id_curr, {format_columns("max(woe) FILTER (feature = '{0}') AS {0}", STRING_COLUMNS[TEST] + NUMERIC_COLUMNS[TEST])}
FROM scores GROUP BY ALL
"""

CATEGORY_LABEL_PERCENT = f"""
SELECT *, round_even(1000 * n / category_total, 0) / 10 AS percent_of_category FROM (
    SELECT feature, value AS category, target, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY feature, value)::BIGINT AS category_total
    FROM {text_cells(TRAIN)} WHERE value IS NOT NULL GROUP BY feature, value, target
)
"""

RISK_GROUPS = f"""
SELECT sk_id_curr, is_train, feature, if(rate >= 8.2, 1, 0) AS high_risk, if(rate <= 8.2, 1, 0) AS low_risk,
    CASE WHEN rate <= 6 THEN 'low' WHEN rate < 10 THEN 'medium' WHEN rate >= 10 THEN 'high' END AS band
FROM {unpivot_sql(APPLICATIONS, STRING_COLUMNS[TRAIN], "VARCHAR")} LEFT JOIN (
    SELECT feature, category AS value, percent_of_category AS rate FROM ({CATEGORY_LABEL_PERCENT}) WHERE target = 1
) USING (feature, value)
"""

_BAND_FLAGS = ", ".join(
    f"max(if(feature = '{name}' AND band = '{band}', 1, 0)) AS {name}_{band}_risk"
    for name in STRING_COLUMNS[TRAIN]
    for band in ("high", "medium", "low")
)

RISK_GROUP_FLAGS = (
    f"SELECT sk_id_curr, is_train, {_BAND_FLAGS} FROM ({RISK_GROUPS}) GROUP BY ALL"
)

IMPUTE_AND_STANDARDIZE = f"""
WITH filled AS (
    SELECT sk_id_curr, is_train, feature, centre, coalesce(value, centre) AS imputed
    FROM {unpivot_sql(APPLICATIONS, NUMERIC_COLUMNS[TRAIN])} JOIN (
        SELECT feature, if(min(value) = max(value), min(value), avg(value)) AS centre
        FROM {number_cells(TRAIN)} WHERE value IS NOT NULL GROUP BY ALL
    ) USING (feature)
)
SELECT sk_id_curr, is_train, feature, imputed, (imputed - centre) / deviation AS scaled
FROM filled JOIN (
    SELECT feature, if(min(imputed) = max(imputed), 1, stddev_pop(imputed)) AS deviation
    FROM filled WHERE is_train = 1 GROUP BY ALL
) USING (feature)
"""

"""SQL equivalents of the exact (non-approximate) queries in `profiles`."""

from riskloom.queries.inputs import (
    BUREAU,
    BUREAU_BALANCE,
    CARD,
    PAYMENTS,
    POS,
    PREVIOUS,
    TRAIN,
)
from riskloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    unpivot_sql,
    format_columns,
    nullify_non_finite_sql,
    union_extracts_sql,
    number_cells,
    text_cells,
)

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"


def correlations_sql(relation: str, columns: list[str], row_key: str) -> str:
    """Build SQL for the Pearson correlation of each column with each later one, over rows where both are non-null."""
    name_literals = format_columns("'{0}'", columns)
    non_null_filter = "FILTER (a.value IS NOT NULL AND b.value IS NOT NULL)"
    return f"""
    WITH cell AS (SELECT {row_key}, feature, value, list_position([{name_literals}], feature) AS place FROM {unpivot_sql(relation, columns)})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) {non_null_filter} AS n_pairs,
        CASE WHEN min(a.value) {non_null_filter} < max(a.value) {non_null_filter} AND min(b.value) {non_null_filter} < max(b.value) {non_null_filter}
            THEN corr(a.value, b.value) END AS correlation
    FROM cell AS a JOIN cell AS b ON a.{row_key} = b.{row_key} AND a.place < b.place GROUP BY ALL
    """


def box_summary_sql(relation: str, group_keys: str) -> str:
    """Build SQL for the box plot statistics of `value` per group."""
    return f"""
    WITH known AS (SELECT {group_keys}, value FROM {relation} WHERE value IS NOT NULL),
    fenced AS (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM known JOIN (SELECT {group_keys}, {_QUARTILES} FROM known GROUP BY ALL) USING ({group_keys})
    )
    SELECT {group_keys}, count(*) AS n, q1, median, q3, least(q1, min(value) FILTER (inside)) AS whisker_low,
        greatest(q3, max(value) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY {group_keys}, q1, median, q3
    """


def _column_profile_sql(extract: str) -> str:
    return f"""(
    SELECT coalesce(column_name, '(all)') AS column_name, data_type, count(*) AS n_cells,
        count(*) FILTER (cell IS NOT NULL AND NOT (data_type = 'double' AND cell LIKE '%nan')) AS n_present,
        n_cells - n_present AS n_missing,
        count(*) FILTER (data_type = 'double' AND cell LIKE '%inf') AS n_infinite
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {extract}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (
        SELECT column_name,
            CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END
                AS data_type
        FROM (DESCRIBE {extract})
    ) USING (column_name)
    GROUP BY GROUPING SETS ((column_name, data_type), ())
    )"""


def _duplicate_counts_sql(extract: str) -> str:
    nan_to_null_sql = f"(SELECT * REPLACE ({format_columns('if(isnan({0}), NULL, {0}) AS {0}', NUMERIC_COLUMNS[extract])}) FROM {extract})"
    return f"""(
    SELECT *, n_rows - n_distinct AS n_duplicates FROM (
        SELECT (SELECT count(*) FROM {extract}) AS n_rows, count(*) AS n_distinct
        FROM (SELECT DISTINCT COLUMNS(lambda name: name <> 'seq') FROM {nan_to_null_sql})
    ))"""


TABLE_PROFILE = (
    f"SELECT * FROM {union_extracts_sql(NUMERIC_COLUMNS, _column_profile_sql)}"
)

DUPLICATE_ROWS = f"SELECT * FROM {union_extracts_sql([BUREAU_BALANCE, POS, CARD, PAYMENTS], _duplicate_counts_sql)}"

VALUE_COUNTS = f"""
SELECT table_name, feature, value AS category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, feature) AS frequency
FROM (
    SELECT table_name, feature, value
    FROM {union_extracts_sql([TRAIN, BUREAU, BUREAU_BALANCE, PREVIOUS, POS, CARD], text_cells)}
    UNION ALL SELECT 'application_train', 'target', target::VARCHAR FROM application_train
) WHERE value IS NOT NULL GROUP BY table_name, feature, value
"""

DESCRIBE_COLUMNS = f"""
SELECT table_name, feature, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM {union_extracts_sql([POS, PAYMENTS], number_cells)} GROUP BY ALL
"""

HISTOGRAM = f"""
WITH layouts AS (
    SELECT table_name, feature,
        if(min_value = max_value, min_value - 0.5, min_value) AS origin,
        if(min_value = max_value, 1, max_value - min_value) AS span,
        if(min_value = max_value, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * (q3 - q1), 0))))::BIGINT
            AS n_bins
    FROM ({DESCRIBE_COLUMNS}) WHERE n > 0
),
placed AS (
    SELECT *, least(floor((value - origin) * n_bins / span)::BIGINT, n_bins - 1) AS bin
    FROM {union_extracts_sql([POS, PAYMENTS], number_cells)} JOIN layouts USING (table_name, feature)
    WHERE value IS NOT NULL
)
SELECT table_name, feature, bin, n_bins, origin + span * bin / n_bins AS lower_edge,
    origin + span * (bin + 1) / n_bins AS upper_edge, count(*) AS n_values
FROM placed GROUP BY ALL
"""

BOX_SUMMARY = box_summary_sql(
    union_extracts_sql([POS, CARD], number_cells), "table_name, feature"
)

CORRELATION_MATRIX = correlations_sql(
    nullify_non_finite_sql(CARD), NUMERIC_COLUMNS[CARD], "seq"
)

"""SQL equivalents of the queries in `storage`."""

from riskloom.queries.inputs import BUREAU, CARD, PAYMENTS, POS, PREVIOUS, TRAIN
from riskloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    unpivot_sql,
    nullify_non_finite_sql,
    union_extracts_sql,
    text_cells,
)
from riskloom.sources.schemas import INCOMING_APPLICATION_SCHEMA

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_PARSED_FILES = f"""
lines AS (
    SELECT file_name, seq, line_text,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)] AS fields,
        regexp_full_match(',' || line_text, '(,({_FIELD_PATTERN}))+') AS sound
    FROM application_csv
),
headers AS (
    SELECT file_name, seq AS header_seq, line_text AS header_text, fields AS header
    FROM lines QUALIFY seq = min(seq) OVER (PARTITION BY file_name) AND sound
),
records AS (
    SELECT file_name, header,
        [if(field IN ('', 'NA', 'NaN', 'nan', 'NULL', 'null'), NULL, field) FOR field IN fields] AS texts
    FROM lines JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header_text) AND sound AND len(fields) = len(header)
)
"""


def _field_by_name_sql(name: str) -> str:
    return f"texts[list_position([lower(name) FOR name IN header], '{name}')]"


def _strict_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    cast_expr = f"try_cast({expr} AS {data_type})"
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _integer_ranges_sql(extract: str) -> str:
    return f"""(
    SELECT column_name, min(try_cast(cell AS BIGINT)) AS min_value, max(try_cast(cell AS BIGINT)) AS max_value,
        CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            WHEN min_value IS NULL AND column_type = 'INTEGER' THEN 'int'
            ELSE 'bigint' END AS narrow_type
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {extract}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE {extract}) USING (column_name)
    WHERE column_type IN ('INTEGER', 'BIGINT') GROUP BY column_name, column_type
    )"""


_TYPED_COLUMN_EXPRS = {
    name: _strict_cast_sql(_field_by_name_sql(name), data_type)
    for name, data_type in INCOMING_APPLICATION_SCHEMA.types.items()
}

APPLICATION_CSV_INGEST = f"""
WITH {_PARSED_FILES}
SELECT file_name, {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_COLUMN_EXPRS.items())}
FROM records
WHERE sk_id_curr IS NOT NULL
    AND {" AND ".join(f"({name} IS NOT NULL OR {_field_by_name_sql(name)} IS NULL)" for name in _TYPED_COLUMN_EXPRS)}
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_PARSED_FILES},
names AS (
    SELECT file_name, unnest(header) AS name, unnest(range(len(header)))::INTEGER AS column_position FROM headers
),
fields AS (
    SELECT file_name, name, column_position, texts IS NOT NULL AS found, texts[column_position + 1] AS field
    FROM names LEFT JOIN records USING (file_name)
)
SELECT file_name, column_position, if(name = '', 'Unnamed: ' || column_position, name) AS column_name,
    CASE WHEN bool_or(NOT regexp_full_match(field, '{_DECIMAL_PATTERN}')) THEN 'string'
        WHEN bool_and({_strict_cast_sql("field", "bigint")} IS NOT NULL) THEN 'bigint' ELSE 'double' END AS inferred_type,
    count(*) FILTER (found) AS n_records, count(*) FILTER (found AND field IS NULL) AS n_null
FROM fields GROUP BY ALL
"""

FEATURE_TABLE_EXPORT = f"""
WITH wanted AS (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT name_loan_purpose) FROM previous_application)) AS name_loan_purpose
    FROM (SELECT DISTINCT sk_id_curr FROM previous_application)
),
means AS (SELECT sk_id_curr, name_loan_purpose, avg(amt_credit) AS value FROM {nullify_non_finite_sql(PREVIOUS)} GROUP BY ALL)
SELECT unnest(['csv', 'parquet']) AS file_format, sk_id_curr, 'credit_' || name_loan_purpose AS feature, value
FROM wanted LEFT JOIN means USING (sk_id_curr, name_loan_purpose) WHERE name_loan_purpose IS NOT NULL
"""

SORTED_PAYMENT_EXPORT = f"""
SELECT seq, row_number() OVER (ORDER BY sk_id_prev, days_instalment NULLS LAST, seq) AS row_position,
    sk_id_prev, days_instalment
FROM {nullify_non_finite_sql(PAYMENTS)}
"""

NARROW_TYPES = f"SELECT * FROM {union_extracts_sql([TRAIN, POS, CARD, PAYMENTS], _integer_ranges_sql)}"


def _float_precision_loss_sql(extract: str) -> str:
    double_columns_sql = (
        f"SELECT column_name FROM (DESCRIBE {extract}) WHERE column_type = 'DOUBLE'"
    )
    return f"""(
        SELECT column_name, min_value, max_value, n_infinite, if(fits, 'float', 'double') AS narrow_type,
            if(fits, changed, 0) AS n_changed, if(fits, error, 0) AS max_error
        FROM (
            SELECT feature AS column_name, min(known) AS min_value, max(known) AS max_value,
                count(*) FILTER (isinf(value)) AS n_infinite,
                n_infinite = 0 AND max(abs(known)) < 3.4028234663852886e38 AS fits,
                count(*) FILTER (stored <> known) AS changed, max(abs(stored - known)) AS error
            FROM (
                SELECT feature, value, if(isfinite(value), value, NULL) AS known,
                    try_cast(known AS FLOAT)::DOUBLE AS stored
                FROM {unpivot_sql(extract, NUMERIC_COLUMNS[extract])} WHERE feature IN ({double_columns_sql})
            ) GROUP BY feature
        ))"""


NARROW_FLOATS = f"SELECT * FROM {union_extracts_sql([TRAIN, BUREAU, PREVIOUS, POS, CARD, PAYMENTS], _float_precision_loss_sql)}"

SANITIZE_FEATURE_NAMES = f"""
SELECT *, count(*) OVER namesakes > 1 AS collides, raw_name = min(raw_name) OVER namesakes AS is_first
FROM (
    SELECT raw_name, translate(raw_name, '{{}}[]:,"''', '') AS clean_name, count(*) AS n_rows
    FROM (
        SELECT if(table_name = 'bureau', 'buro_', 'prev_') || feature || '_' || value AS raw_name
        FROM {union_extracts_sql([BUREAU, PREVIOUS], text_cells)} WHERE value IS NOT NULL
    ) GROUP BY ALL
)
WINDOW namesakes AS (PARTITION BY clean_name)
"""

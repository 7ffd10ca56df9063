"""SQL equivalents of the deterministic queries in `selection`."""

from riskloom.plans.screening import HISTORY_PREFIXES
from riskloom.queries.applications_sql import ASSEMBLE_FEATURES, history_joins_sql
from riskloom.queries.inputs import BUREAU, CARD, HISTORIES, PAYMENTS, PREVIOUS, TRAIN
from riskloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    unpivot_sql,
    nullify_non_finite_sql,
    union_extracts_sql,
    number_cells,
    quantile_sql,
    text_cells,
)
from riskloom.queries.profiles_sql import correlations_sql

_SCREENING_FEATURES = [f"app_{name}" for name in NUMERIC_COLUMNS[TRAIN]] + [
    prefix + name
    for extract, prefix in HISTORY_PREFIXES.items()
    for name in ["count", *[f"{column}_mean" for column in NUMERIC_COLUMNS[extract]]]
]


def _share_variances_sql(relation: str) -> str:
    return f"""
    SELECT table_name, feature, count(value) AS n_values, var_samp(n / known) FILTER (n > 0) AS share_variance
    FROM (
        SELECT table_name, feature, value, count(value) AS n,
            sum(count(value)) OVER (PARTITION BY table_name, feature) AS known
        FROM {relation} GROUP BY table_name, feature, value
    ) GROUP BY ALL
    """


DROP_CONSTANT = " UNION ALL ".join(f"""
    SELECT table_name, feature, least(count(DISTINCT value) FILTER (labelled), 2)::INTEGER AS distinct_capped,
        distinct_capped = 2 AS selected
    FROM (
        SELECT *, sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS labelled
        FROM {union_extracts_sql([TRAIN, *HISTORIES], unpivot_fn)}
    ) GROUP BY table_name, feature
    """ for unpivot_fn in (number_cells, text_cells))

DROP_MISSING = " UNION ALL ".join(
    f"""
    SELECT table_name, feature, count(*) FILTER ({missing_predicate}) / count(*) AS missing_share,
        missing_share <= 0.6 AS selected
    FROM {union_extracts_sql([TRAIN, BUREAU, PREVIOUS, CARD], unpivot_fn)} GROUP BY table_name, feature
    """
    for unpivot_fn, missing_predicate in [
        (
            lambda extract: unpivot_sql(extract, NUMERIC_COLUMNS[extract]),
            "value IS NULL OR isnan(value)",
        ),
        (text_cells, "value IS NULL"),
    ]
)

DROP_LOW_VARIANCE_CAT = f"""
SELECT *, coalesce(share_variance >= 0.01, true) AS selected
FROM ({_share_variances_sql(union_extracts_sql([TRAIN, PREVIOUS], text_cells))})
"""

DROP_LOW_VARIANCE_NUM = f"""
SELECT table_name, feature, var_samp(value) AS sample_variance, coalesce(sample_variance >= 0.1, true) AS selected
FROM {union_extracts_sql([TRAIN, CARD], number_cells)} GROUP BY table_name, feature
"""

SELECT_BY_SHARE_VARIANCE = " UNION ALL ".join(
    f"""SELECT *, coalesce(share_variance > 0.01, false) AS selected
    FROM ({_share_variances_sql(union_extracts_sql([TRAIN, PAYMENTS], unpivot_fn))})"""
    for unpivot_fn in (number_cells, text_cells)
)

DROP_CORRELATED = f"""
SELECT feature_b AS feature, max(abs(correlation)) AS max_abs_correlation,
    coalesce(max_abs_correlation <= 0.9, true) AS selected
FROM ({correlations_sql(nullify_non_finite_sql(TRAIN), NUMERIC_COLUMNS[TRAIN], "sk_id_curr")}) GROUP BY feature_b
UNION ALL SELECT '{NUMERIC_COLUMNS[TRAIN][0]}', NULL, true
"""

FILTER_CASCADE = f"""
WITH train AS MATERIALIZED (SELECT * FROM ({ASSEMBLE_FEATURES}) WHERE is_train = 1),
early AS (
    SELECT feature,
        CASE WHEN avg(if(value IS NULL, 1, 0)) > 0.6 THEN 'missing' WHEN var_samp(value) < 0.001 THEN 'variance' END
            AS reason
    FROM {unpivot_sql("train", _SCREENING_FEATURES)} GROUP BY ALL
),
repeats AS (
    SELECT feature_b FROM ({correlations_sql("train", _SCREENING_FEATURES, "sk_id_curr")})
    WHERE abs(correlation) > 0.9 AND feature_a IN (SELECT feature FROM early WHERE reason IS NULL)
)
SELECT feature, coalesce(reason, if(feature IN (FROM repeats), 'correlation', NULL)) AS dropped_by FROM early
"""

TOP_HISTORY_FEATURES = f"""
WITH traits AS (
    FROM (FROM (SELECT sk_id_curr, target FROM application_train) {history_joins_sql(["min", "max"])})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
),
deciles AS (
    SELECT feature, list_distinct([{quantile_sql("ordered", "step", 10)} FOR step IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ordered FROM traits GROUP BY ALL)
),
bins AS (
    SELECT feature, if(value IS NULL, -1, len([cut FOR cut IN cuts IF cut < value])) AS bin,
        sum(1 - target) / (SELECT nullif(sum(1 - target), 0) FROM application_train) AS good,
        sum(target) / (SELECT nullif(sum(target), 0) FROM application_train) AS bad
    FROM traits JOIN deciles USING (feature) GROUP BY feature, bin
),
scores AS (SELECT feature, sum(if(good > 0 AND bad > 0, (good - bad) * ln(good / bad), 0)) AS iv FROM bins GROUP BY ALL)
SELECT row_number() OVER (ORDER BY round(iv, 9) DESC, feature)::INTEGER AS iv_rank, feature, iv
FROM scores QUALIFY iv_rank <= 20
"""

"""SQL equivalents of the queries in `models` that do not require model training."""

from riskloom.queries.inputs_sql import unpivot_sql, nullify_non_finite_sql

STRATIFIED_FOLDS = """
WITH dealt AS (
    SELECT target,
        (row_number() OVER (ORDER BY target <> (SELECT arg_min(target, sk_id_curr) FROM application_train)) - 1) % 5
            AS fold
    FROM application_train
),
places AS (SELECT target, fold, row_number() OVER (PARTITION BY target ORDER BY fold) AS place FROM dealt),
applicants AS (
    SELECT sk_id_curr, target, row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) AS place,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS class_weight
    FROM application_train
)
SELECT sk_id_curr, target, fold::INTEGER AS fold, class_weight FROM applicants JOIN places USING (target, place)
"""

AUC_GINI = f"""
WITH ranked AS (
    SELECT feature, target, value,
        rank() OVER (PARTITION BY feature ORDER BY value DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS middle_rank
    FROM {unpivot_sql(nullify_non_finite_sql("application_train"), ["ext_source_1", "ext_source_2", "ext_source_3"])}
)
SELECT feature AS score_name, count(value) AS n, count(value) FILTER (target = 1) AS events,
    (sum(middle_rank) FILTER (target = 1 AND value IS NOT NULL) - events * (events + 1) / 2)
        / nullif(events * (n - events), 0) AS auc,
    2 * auc - 1 AS gini
FROM ranked GROUP BY feature
"""

CLASSIFICATION_REPORT = f"""
WITH guesses AS (
    SELECT target, (ext_source_2 < 0.5)::INTEGER AS guess FROM application_train WHERE isfinite(ext_source_2)
),
classes AS (
    SELECT class::VARCHAR AS row_name,
        coalesce(avg((target = class)::INTEGER) FILTER (guess = class), 0) AS precision_score,
        coalesce(avg((guess = class)::INTEGER) FILTER (target = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (target = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM guesses) GROUP BY class
),
lines AS (
    FROM classes
    UNION ALL
    SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
        weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT avg((target = guess)::INTEGER) FROM guesses) AS accuracy,
    (SELECT gini FROM ({AUC_GINI}) WHERE score_name = 'ext_source_2') AS gini
FROM lines
"""

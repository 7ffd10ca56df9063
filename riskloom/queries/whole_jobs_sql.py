"""SQL equivalents of the queries in `whole_jobs`, where they can be expressed in SQL."""

from riskloom.queries.applications_sql import APPLICATION_CLEAN, ASSEMBLE_FEATURES
from riskloom.queries.inputs_sql import STRING_COLUMNS, unpivot_sql

APPLICANT_DRIFT_REPORT = f"""
WITH numbers AS (
    SELECT is_train, feature, round(value, 6) AS value
    FROM ({ASSEMBLE_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, is_train))))
),
deciles AS (
    SELECT feature, list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS ordered FROM numbers WHERE is_train = 1 AND value IS NOT NULL
        GROUP BY feature
    )
),
binned AS (
    SELECT is_train, feature,
        if(value IS NULL, NULL, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR) AS bin
    FROM numbers LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT is_train, 'app_' || feature, value
    FROM {unpivot_sql(f"({APPLICATION_CLEAN})", STRING_COLUMNS["application_train"], "VARCHAR")}
),
shares AS (
    SELECT feature, bin, count(*) FILTER (is_train = 1) AS train, count(*) FILTER (is_train = 0) AS test,
        (train + 0.5::DOUBLE) / sum(train + 0.5::DOUBLE) OVER (PARTITION BY feature) AS train_share,
        (test + 0.5::DOUBLE) / sum(test + 0.5::DOUBLE) OVER (PARTITION BY feature) AS test_share
    FROM binned GROUP BY feature, bin
)
SELECT feature, count(*) AS n_bins,
    sum(if(bin IS NULL, train, 0))::BIGINT AS train_missing, sum(if(bin IS NULL, test, 0))::BIGINT AS test_missing,
    sum((test_share - train_share) * ln(test_share / train_share)) AS psi
FROM shares GROUP BY feature
"""

WITH sides AS (
    SELECT 'training' AS side, * FROM {_split_policies} WHERE split = 'train'
    UNION ALL BY NAME
    SELECT * FROM {quote_conform}
    JOIN (SELECT DISTINCT request_id, strftime(requested_at, '%Y-%m') AS side FROM quote_requests) USING (request_id)
    WHERE bad_column IS NULL
),
numbers AS (
    FROM (SELECT side, COLUMNS(['age', 'annual_income', 'dependants', 'health_score', 'prior_claims', 'credit_score',
                                'admin_fee'])::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side))))
),
texts AS (
    FROM (SELECT side, COLUMNS(['cover_level', 'area', 'occupation', 'smoker', 'channel', 'start_year'])::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side))))
),
ranges AS (
    SELECT feature, xs[1] AS low, xs[-1] AS high, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM numbers WHERE side = 'training' AND x IS NOT NULL GROUP BY feature)
),
seen AS (SELECT DISTINCT feature, x, 'seen ' || x AS category FROM texts WHERE side = 'training'),
cells AS (
    SELECT side, feature, x IS NULL AS missing, x IS NOT NULL AND coalesce(x NOT BETWEEN low AND high, true) AS outside,
           coalesce(len([cut FOR cut IN cuts IF cut < x]), 0)::VARCHAR AS bucket
    FROM numbers LEFT JOIN ranges USING (feature)
    UNION ALL
    SELECT side, feature, x IS NULL, x IS NOT NULL AND category IS NULL, category FROM texts LEFT JOIN seen USING (feature, x)
),
months AS (
    SELECT side AS request_month, feature, count(*) AS n_requests,
           count(*) FILTER (missing) AS n_missing, count(*) FILTER (outside) AS n_outside
    FROM cells WHERE side <> 'training' GROUP BY side, feature
),
shares AS (
    SELECT request_month, feature, n_requests, n_missing, n_outside,
           greatest(count(*) FILTER (side = request_month) / n_requests, 0.0001) AS q,
           count(*) FILTER (side = 'training') / (SELECT nullif(count(*), 0) FROM sides WHERE side = 'training') AS p
    FROM months JOIN cells USING (feature)
    GROUP BY request_month, feature, n_requests, n_missing, n_outside, missing, bucket
)
SELECT request_month, feature, n_requests, n_missing, n_outside,
       sum((q - greatest(p, 0.0001)) * ln(q / greatest(p, 0.0001))) FILTER (p IS NOT NULL) AS psi
FROM shares
GROUP BY ALL

WITH pairs AS (
    SELECT DISTINCT run_id, policy_id, premium_amount AS y, CASE WHEN isfinite(prediction) THEN prediction END AS p
    FROM run_predictions JOIN {iqr_filter} ON id = policy_id
)
SELECT run_id,
       count(*) AS n_pairs,
       CASE WHEN count(p) = n_pairs THEN sqrt(avg((y - p) ** 2)) END AS rmse,
       CASE WHEN count(p) = n_pairs THEN avg(abs(y - p)) END AS mae,
       CASE WHEN count(p) = n_pairs AND count(DISTINCT y) > 1 THEN 1 - avg((y - p) ** 2) / var_pop(y) END AS r2,
       CASE WHEN count(p) = n_pairs AND min(least(y, p)) > -1
            THEN sqrt(avg(CASE WHEN least(y, p) > -1 THEN (ln(1 + y) - ln(1 + p)) ** 2 END)) END AS rmsle
FROM pairs
GROUP BY run_id

SELECT experiment, run_id, 'param' AS kind, 'model' AS name, model_name AS text_value, NULL::DOUBLE AS number_value
FROM model_runs
UNION ALL
SELECT experiment, run_id, 'param', param.name, last(param.value ORDER BY place), NULL
FROM (SELECT *, unnest(params) AS param, generate_subscripts(params, 1) AS place FROM model_runs)
WHERE param.name <> 'model'
GROUP BY experiment, run_id, param.name
UNION ALL
SELECT experiment, run_id, 'metric', upper(metric), NULL, amount
FROM model_runs
JOIN (FROM {regression_metrics} UNPIVOT (amount FOR metric IN (mae, r2, rmsle))) USING (run_id)

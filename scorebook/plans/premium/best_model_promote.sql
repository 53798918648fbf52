SELECT experiment, version, run_id, model_name, stage, NULL::DOUBLE AS rmsle, false AS is_new
FROM model_versions
UNION ALL
SELECT experiment,
       1 + coalesce((SELECT max(version) FROM model_versions WHERE experiment = model_runs.experiment), 0),
       run_id, model_name, 'Production', rmsle, true
FROM model_runs JOIN {regression_metrics} USING (run_id)
WHERE status = 'FINISHED' AND rmsle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY round(rmsle, 9), started_at, run_id) = 1

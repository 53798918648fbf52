SELECT * EXCLUDE (totals),
       len([t FOR t IN totals IF t < q1 - 1.5 * (q3 - q1) OR t > q3 + 1.5 * (q3 - q1)]) AS outliers
FROM (
    SELECT match_type,
           count(*) AS n_matches,
           min(total_runs) AS min_runs,
           quantile_cont(total_runs, 0.25) AS q1,
           quantile_cont(total_runs, 0.5) AS median_runs,
           quantile_cont(total_runs, 0.75) AS q3,
           max(total_runs) AS max_runs,
           avg(total_runs) AS mean_runs,
           stddev_samp(total_runs) AS stddev_runs,
           list(total_runs) AS totals
    FROM {_match_totals}
    GROUP BY match_type
)

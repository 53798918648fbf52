SELECT place, batter, total_runs AS runs
FROM {top_run_scorers}

SELECT row_number() OVER (ORDER BY total_runs DESC, match_id) AS place, match_id, match_type, total_runs
FROM {_match_totals}
QUALIFY place <= 5

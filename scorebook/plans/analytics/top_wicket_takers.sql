SELECT place, bowler, wickets AS total_wickets
FROM {top_bowlers_conditional}
WHERE wickets > 0

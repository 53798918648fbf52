SELECT report, label, amount::DECIMAL(24, 4) AS amount, place
FROM (
    SELECT 'top_run_scorers' AS report, batter AS label, total_runs AS amount, place FROM {top_run_scorers}
    UNION ALL SELECT 'top_wicket_takers', bowler, total_wickets, place FROM {top_wicket_takers}
    UNION ALL SELECT 'team_wins', winner, wins, place FROM {team_wins}
    UNION ALL SELECT 'team_runs', batting_team, runs_scored, place FROM {team_runs}
    UNION ALL SELECT 'avg_runs_by_format', match_type, avg_runs_per_match, NULL FROM {avg_runs_by_format}
    UNION ALL SELECT 'dismissal_types', wicket_kind, dismissals, place FROM {dismissal_types}
    UNION ALL SELECT 'team_win_percentage', team, rtrim(win_percentage, '%')::DECIMAL(5, 2), place
              FROM {team_win_percentage}
    UNION ALL SELECT 'boundary_counts', batter, sixes, place FROM {boundary_counts}
    UNION ALL SELECT 'highest_run_matches', match_id, total_runs, place FROM {highest_run_matches}
    UNION ALL SELECT 'most_appearances', batter, matches_played, place FROM {most_appearances}
)

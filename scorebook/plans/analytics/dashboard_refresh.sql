WITH cells AS (
    SELECT 'kpi_cards' AS dataset, '' AS label, * FROM {kpi_cards}
    UNION ALL BY NAME
    SELECT 'runs_over_time' AS dataset, match_id AS label, total_runs FROM {runs_over_time}
    UNION ALL BY NAME
    SELECT 'team_win_share' AS dataset, team AS label, win_pct, loss_pct, no_winner_pct FROM {team_win_share}
    UNION ALL BY NAME
    SELECT 'dismissal_share' AS dataset, wicket_kind AS label, dismissals, share_pct FROM {dismissal_share}
    UNION ALL BY NAME
    SELECT 'player_format_matrix' AS dataset, player AS label, * EXCLUDE (player) FROM {player_format_matrix}
)
UNPIVOT cells ON COLUMNS(* EXCLUDE (dataset, label)) INTO NAME measure VALUE amount

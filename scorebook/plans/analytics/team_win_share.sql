SELECT *,
       100 * wins / appearances AS win_pct,
       100 * losses / appearances AS loss_pct,
       100 * no_winner / appearances AS no_winner_pct
FROM (
    SELECT team,
           count(*) AS appearances,
           count(*) FILTER (winner = team) AS wins,
           count(*) FILTER (winner <> team) AS losses,
           count(*) FILTER (winner IS NULL) AS no_winner
    FROM (SELECT unnest([team1, team2]) AS team, winner FROM match_headers)
    WHERE team IS NOT NULL
    GROUP BY ALL
)

SELECT *, 100 * toss_winner_wins / nullif(decided, 0) AS win_pct
FROM (
    SELECT match_type, toss_decision,
           count(*) AS played,
           count(winner) AS decided,
           count(*) FILTER (winner = toss_winner) AS toss_winner_wins
    FROM match_headers
    WHERE toss_winner IS NOT NULL
    GROUP BY match_type, toss_decision
)

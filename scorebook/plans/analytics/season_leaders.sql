WITH played AS {_season_deliveries},
boards AS (
    SELECT match_type, match_year, 'runs' AS board, batter AS player, sum(runs_batter)::BIGINT AS amount
    FROM played
    GROUP BY ALL
    UNION ALL
    SELECT match_type, match_year, 'wickets', bowler, count(wicket_kind) AS amount
    FROM played
    GROUP BY ALL
    HAVING amount > 0
)
SELECT match_type, match_year, board,
       (row_number() OVER (PARTITION BY match_type, match_year, board ORDER BY amount DESC, player))::INT AS place,
       player, amount
FROM boards
WHERE player IS NOT NULL
QUALIFY place <= 10

WITH balls AS {_repaired_deliveries},
mentions AS (
    SELECT *, 'batting' AS card, 1 AS role, batter AS player FROM balls
    UNION ALL SELECT *, 'batting', 2, non_striker FROM balls
    UNION ALL SELECT *, 'batting', 3, player_out FROM balls
    UNION ALL SELECT *, 'bowling', 4, bowler FROM balls
)
SELECT match_id, inning_number, card, player,
       (row_number() OVER (PARTITION BY match_id, inning_number, card ORDER BY min(id::HUGEINT * 5 + role)))::INT AS place,
       count(*) FILTER (role IN (1, 4)) AS balls,
       sum(CASE role WHEN 1 THEN runs_batter WHEN 4 THEN runs_total ELSE 0 END)::BIGINT AS runs,
       count(*) FILTER (role IN (1, 4) AND runs_batter = 4) AS fours,
       count(*) FILTER (role IN (1, 4) AND runs_batter = 6) AS sixes,
       count(*) FILTER (role = 3 OR role = 4 AND wicket_kind IS NOT NULL) AS wickets,
       last(wicket_kind ORDER BY id) FILTER (role = 3) AS how_out,
       last(bowler ORDER BY id) FILTER (role = 3) AS out_bowler
FROM mentions
WHERE player IS NOT NULL
GROUP BY match_id, inning_number, card, player

WITH cells AS (SELECT table_name, column_name, cell, text_limit, count(*) AS n_rows FROM {_cells} GROUP BY ALL)
SELECT table_name, 'primary_key' AS rule, column_name, cell AS bad_value, n_rows
FROM cells
WHERE (column_name IN ('id', 'team_name') OR (table_name, column_name) = ('match_headers', 'match_id'))
  AND (cell IS NULL OR n_rows > 1)
UNION ALL
SELECT table_name, 'foreign_key', column_name, cell, n_rows
FROM cells ANTI JOIN teams ON cell = team_name
WHERE table_name <> 'deliveries' AND cell IS NOT NULL
  AND column_name IN ('team1', 'team2', 'toss_winner', 'winner', 'batting_team', 'bowling_team')
UNION ALL
SELECT table_name, 'foreign_key', column_name, cell, n_rows
FROM cells ANTI JOIN match_headers ON cell = match_id
WHERE column_name = 'match_id' AND cell IS NOT NULL
UNION ALL
SELECT table_name, 'length', column_name, cell, n_rows
FROM cells
WHERE length(cell) > text_limit

-- Every cell of the four tables as text, with its row's key and, for a text column, its limit.
WITH cells AS (
    SELECT 'teams' AS table_name, team_name AS row_key, 'team_name' AS column_name, team_name AS cell FROM teams
    UNION ALL
    SELECT 'match_headers', * FROM (SELECT match_id AS row_key, COLUMNS(*)::VARCHAR FROM match_headers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'innings', * FROM (SELECT id::VARCHAR AS row_key, COLUMNS(*)::VARCHAR FROM innings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'deliveries', * FROM (SELECT id::VARCHAR AS row_key, COLUMNS(*)::VARCHAR FROM deliveries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
)
SELECT *,
       CASE WHEN column_name SIMILAR TO 'id|inning_number|match_date|overs|ball|wickets|runs.*' THEN NULL
            WHEN column_name IN ('match_type', 'toss_decision', 'result', 'margin', 'extras_type', 'wicket_kind')
                THEN 50
            WHEN column_name = 'country' THEN 100
            ELSE 255 END AS text_limit
FROM cells

WITH balls AS {_repaired_deliveries},
rebuilt AS {innings_rebuild},
overlong AS (SELECT table_name, row_key FROM {_cells} WHERE length(cell) > text_limit),
statuses AS (
    SELECT match_id,
           CASE WHEN match_id NOT IN (SELECT match_id FROM match_headers) THEN 'orphan'
                WHEN match_id IN (SELECT row_key FROM overlong WHERE table_name = 'match_headers'
                                  UNION SELECT match_id FROM balls JOIN overlong
                                  ON table_name = 'deliveries' AND row_key = id::VARCHAR) THEN 'length'
                ELSE 'kept' END AS status
    FROM (SELECT match_id FROM match_headers UNION SELECT match_id FROM innings UNION SELECT match_id FROM deliveries)
),
named AS (
    SELECT match_id, unnest([team1, team2, toss_winner, winner]) AS team_name FROM match_headers
    UNION SELECT match_id, unnest([batting_team, bowling_team]) FROM rebuilt
)
SELECT match_id, status,
       (SELECT count(*) FROM rebuilt WHERE match_id = kept_id) AS innings_rows,
       (SELECT coalesce(sum(try_cast(runs AS INT)), 0)::BIGINT FROM rebuilt WHERE match_id = kept_id) AS innings_runs,
       (SELECT count(*) FROM balls WHERE match_id = kept_id) AS delivery_rows,
       (SELECT coalesce(sum(runs_total), 0)::BIGINT FROM balls WHERE match_id = kept_id) AS delivery_runs,
       (SELECT count(*) FROM deliveries WHERE match_id = matches.match_id)
           - (SELECT count(*) FROM balls WHERE match_id = kept_id) AS removed_deliveries,
       (SELECT count(team_name) FROM named ANTI JOIN teams USING (team_name) WHERE match_id = kept_id) AS new_teams
FROM (SELECT *, CASE WHEN status = 'kept' THEN match_id END AS kept_id FROM statuses) AS matches

SELECT match_id, inning_number,
       any_value(batting_team ORDER BY id DESC) AS batting_team,
       any_value(bowling_team ORDER BY id DESC) AS bowling_team,
       sum(runs_total)::BIGINT AS runs,
       count(*) FILTER (wicket_kind IS NOT NULL OR player_out IS NOT NULL) AS wickets,
       try_cast(coalesce(any_value(overs ORDER BY id DESC), 0) + coalesce(any_value(ball ORDER BY id DESC), 0) / 6
                AS DECIMAL(5, 2)) AS overs
FROM {_repaired_deliveries}
GROUP BY match_id, inning_number

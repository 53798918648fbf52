WITH totals AS (
    SELECT match_id, inning_number,
           count(runs) AS stored_rows,
           coalesce(sum(runs), 0)::BIGINT AS stored_runs,
           coalesce(sum(wickets), 0)::BIGINT AS stored_wickets,
           count(runs_total) AS delivery_rows,
           coalesce(sum(runs_total), 0)::BIGINT AS delivery_runs,
           count(*) FILTER (wicket_kind IS NOT NULL OR player_out IS NOT NULL) AS delivery_wickets
    FROM (FROM innings UNION ALL BY NAME FROM deliveries)
    GROUP BY match_id, inning_number
)
SELECT match_id, inning_number,
       CASE WHEN stored_rows = 0 THEN 'no_innings_row'
            WHEN stored_rows > 1 THEN 'repeated'
            WHEN stored_runs <> delivery_runs THEN 'runs_differ'
            WHEN stored_wickets <> delivery_wickets THEN 'wickets_differ' END AS finding,
       * EXCLUDE (match_id, inning_number)
FROM totals
WHERE finding IS NOT NULL

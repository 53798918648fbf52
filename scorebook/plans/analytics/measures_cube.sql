SELECT concat_ws(',',
                 CASE grouping(match_type) WHEN 0 THEN 'match_type' END,
                 CASE grouping(match_year) WHEN 0 THEN 'match_year' END,
                 CASE grouping(batting_team) WHEN 0 THEN 'batting_team' END) AS grouped_by,
       match_type, match_year, batting_team,
       count(*) AS balls,
       sum(runs_total)::BIGINT AS total_runs,
       count(wicket_kind) AS total_wickets,
       count(*) FILTER (runs_batter = 6) AS total_sixes,
       count(*) FILTER (runs_batter = 4) AS total_fours,
       sum(runs_batter)::BIGINT AS player_runs,
       100 * avg(runs_batter) AS strike_rate,
       6 * avg(runs_total) AS economy
FROM (SELECT *, year(match_date)::INT AS match_year FROM deliveries LEFT JOIN match_headers USING (match_id))
GROUP BY CUBE (match_type, match_year, batting_team)
HAVING balls > 0

SELECT venue,
       count(*) AS balls,
       sum(runs_total)::BIGINT AS total_runs,
       count(wicket_kind) AS total_wickets,
       count(*) FILTER (runs_batter = 6) AS total_sixes,
       count(*) FILTER (runs_batter = 4) AS total_fours,
       sum(runs_batter)::BIGINT AS player_runs,
       100 * avg(runs_batter) AS strike_rate,
       6 * avg(runs_total) AS economy
FROM deliveries JOIN match_headers USING (match_id)
WHERE match_type IN ('T20', 'ODI') AND match_date BETWEEN DATE '2015-01-01' AND DATE '2023-12-31'
GROUP BY venue

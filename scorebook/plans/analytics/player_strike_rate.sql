SELECT batter, count(*) AS balls, sum(runs_batter)::BIGINT AS player_runs, 100 * avg(runs_batter) AS strike_rate
FROM deliveries
GROUP BY ALL

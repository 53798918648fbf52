SELECT row_number() OVER (ORDER BY total_runs DESC, batter NULLS LAST) AS place, *
FROM (SELECT batter, sum(runs_batter)::BIGINT AS total_runs FROM deliveries GROUP BY ALL)
QUALIFY place <= 10

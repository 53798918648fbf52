SELECT sum(runs_total)::BIGINT AS total_runs,
       count(wicket_kind) AS total_wickets,
       count(*) FILTER (runs_batter = 6) AS total_sixes,
       count(*) FILTER (runs_batter = 4) AS total_fours
FROM deliveries

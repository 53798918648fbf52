SELECT bowler,
       count(*) AS balls,
       sum(runs_total)::BIGINT AS runs_conceded,
       count(wicket_kind) AS wickets,
       6 * avg(runs_total) AS economy
FROM deliveries
GROUP BY ALL

SELECT *, row_number() OVER (ORDER BY runs_scored DESC, batting_team NULLS LAST) AS place
FROM (SELECT batting_team, sum(runs_total)::BIGINT AS runs_scored FROM deliveries GROUP BY ALL)

SELECT row_number() OVER (ORDER BY wickets DESC, bowler NULLS LAST) AS place, *
FROM (SELECT bowler, count(wicket_kind) AS wickets FROM deliveries GROUP BY ALL)
QUALIFY place <= 10

SELECT *, row_number() OVER (ORDER BY sixes DESC, fours DESC, batter NULLS LAST) AS place
FROM (
    SELECT batter, count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes
    FROM deliveries
    GROUP BY ALL
)

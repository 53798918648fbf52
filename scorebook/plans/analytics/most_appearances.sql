SELECT row_number() OVER (ORDER BY count(*) DESC, batter NULLS LAST) AS place, batter, count(*) AS matches_played
FROM (SELECT DISTINCT batter, match_id FROM deliveries)
GROUP BY batter
QUALIFY place <= 10

SELECT winner, count(winner) AS wins, row_number() OVER (ORDER BY count(winner) DESC, winner) AS place
FROM match_headers
GROUP BY winner
HAVING wins > 0

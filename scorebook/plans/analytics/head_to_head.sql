SELECT team_a, team_b,
       count(*) AS played,
       count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b,
       count(*) FILTER (winner IS NULL OR winner NOT IN (team_a, team_b)) AS undecided,
       max(match_date) AS last_played
FROM (SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b FROM match_headers)
WHERE team1 <> team2
GROUP BY team_a, team_b

WITH shares AS (
    SELECT team, (20000 * count(*) FILTER (winner = team) + count(*)) // (2 * count(*)) AS hundredths
    FROM (SELECT unnest([team1, team2]) AS team, winner FROM match_headers)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY win_percentage DESC, team NULLS LAST) AS place
FROM (SELECT team, printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS win_percentage FROM shares)

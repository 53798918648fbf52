WITH involvements AS (
    SELECT match_id, batter AS player, runs_batter AS scored, NULL AS conceded FROM deliveries
    UNION ALL
    SELECT match_id, bowler, NULL, runs_total FROM deliveries
)
SELECT player,
       (sum(scored) FILTER (match_type = 'Test'))::BIGINT AS test_runs,
       100 * avg(scored) FILTER (match_type = 'Test') AS test_strike_rate,
       6 * avg(conceded) FILTER (match_type = 'Test') AS test_economy,
       (sum(scored) FILTER (match_type = 'ODI'))::BIGINT AS odi_runs,
       100 * avg(scored) FILTER (match_type = 'ODI') AS odi_strike_rate,
       6 * avg(conceded) FILTER (match_type = 'ODI') AS odi_economy,
       (sum(scored) FILTER (match_type = 'T20'))::BIGINT AS t20_runs,
       100 * avg(scored) FILTER (match_type = 'T20') AS t20_strike_rate,
       6 * avg(conceded) FILTER (match_type = 'T20') AS t20_economy
FROM involvements JOIN match_headers USING (match_id)
WHERE player IS NOT NULL AND match_type IN ('Test', 'ODI', 'T20')
GROUP BY player

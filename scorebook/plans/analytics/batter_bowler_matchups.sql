SELECT pairs.*, overall.strike_rate AS overall_strike_rate
FROM (
    SELECT batter, bowler,
           count(DISTINCT match_id) AS n_matches,
           count(*) AS balls,
           sum(runs_batter)::BIGINT AS runs,
           count(wicket_kind) FILTER (player_out = batter) AS dismissals,
           100 * avg(runs_batter) AS strike_rate
    FROM deliveries
    WHERE bowler IS NOT NULL
    GROUP BY batter, bowler
) AS pairs
JOIN {player_strike_rate} AS overall USING (batter)

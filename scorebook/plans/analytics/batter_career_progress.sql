SELECT batter, match_id, match_date,
       row_number() OVER career AS match_no,
       balls, runs,
       (sum(runs) OVER career)::BIGINT AS career_runs,
       100 * sum(runs) OVER recent / sum(balls) OVER recent AS recent_strike_rate
FROM (
    SELECT batter, match_id, match_date, count(*) AS balls, sum(runs_batter)::BIGINT AS runs
    FROM deliveries JOIN match_headers USING (match_id)
    WHERE batter IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY batter ORDER BY match_date, match_id),
       recent AS (PARTITION BY batter ORDER BY match_date, match_id ROWS 9 PRECEDING)
